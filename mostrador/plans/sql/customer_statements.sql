-- standalone
WITH owner AS (
    SELECT i.*, o.customer_id FROM invoices i LEFT JOIN sales_orders o ON o.order_id = i.order_id
),
moves AS (
    SELECT customer_id, invoice_date AS d, total AS invoiced, 0 AS paid FROM owner WHERE total IS NOT NULL
    UNION ALL
    SELECT w.customer_id, p.payment_date, 0, p.amount FROM (SELECT DISTINCT * FROM payments) p JOIN owner w USING (invoice_id)
),
monthly AS (
    SELECT customer_id, year(d)::INT AS year, month(d)::INT AS month, sum(invoiced) AS invoiced, sum(paid) AS paid
    FROM moves GROUP BY ALL
)
SELECT customer_id, year, month,
       (sum(invoiced - paid) OVER w - (invoiced - paid))::DOUBLE AS opening_balance,
       invoiced::DOUBLE AS invoiced, paid::DOUBLE AS paid,
       (sum(invoiced - paid) OVER w)::DOUBLE AS closing_balance
FROM monthly WINDOW w AS (PARTITION BY customer_id ORDER BY year, month)
