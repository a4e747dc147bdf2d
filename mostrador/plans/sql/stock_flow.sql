-- standalone
WITH rec AS (
    SELECT l.product_id, sum(l.quantity) AS r FROM purchase_lines l JOIN purchase_orders po USING (purchase_order_id)
    WHERE strip_accents(lower(trim(po.status))) = 'recibido' GROUP BY 1
),
sold AS (
    SELECT l.product_id, sum(l.quantity) AS s FROM (SELECT DISTINCT * FROM order_lines) l
    WHERE l.order_id IN (SELECT order_id FROM sales_orders
                         WHERE status IS NULL OR strip_accents(lower(trim(status))) <> 'cancelado')
    GROUP BY 1
)
SELECT p.product_id, p.stock, coalesce(r, 0)::BIGINT AS received_units, coalesce(s, 0)::BIGINT AS sold_units,
       (coalesce(r, 0) - coalesce(s, 0))::BIGINT AS net_units
FROM products p LEFT JOIN rec USING (product_id) LEFT JOIN sold USING (product_id)
