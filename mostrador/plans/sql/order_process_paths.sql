-- standalone
WITH event AS (
    SELECT order_id, order_date AS day, 1 AS place, 'ordered' AS kind FROM sales_orders
    UNION ALL SELECT order_id, invoice_date, 2, 'invoiced' FROM invoices
    UNION ALL SELECT order_id, ship_date, 3, 'shipped' FROM shipments
    UNION ALL SELECT order_id, delivery_date, 4, 'delivered' FROM shipments
    UNION ALL SELECT i.order_id, p.payment_date, 5, 'paid'
              FROM (SELECT DISTINCT * FROM payments) p JOIN invoices i USING (invoice_id)
),
orders AS (
    SELECT list(e.kind ORDER BY e.day, e.place) AS path, max(e.day) - min(e.day) AS days
    FROM event e JOIN sales_orders o USING (order_id)
    WHERE o.order_date IS NOT NULL AND e.day IS NOT NULL
    GROUP BY order_id
)
SELECT path, count(*) AS orders, count(*) / sum(count(*)) OVER () AS share, avg(days) AS avg_days
FROM orders GROUP BY path
