-- standalone
WITH pairs AS (
    SELECT DISTINCT l.product_id, l.order_id,
           coalesce(strip_accents(lower(trim(o.status))), '') = 'cancelado' AS cancelled
    FROM order_lines l JOIN sales_orders o USING (order_id)
    WHERE l.product_id IS NOT NULL
)
SELECT product_id, count(*) AS orders, count(*) FILTER (WHERE cancelled) AS cancelled,
       count(*) FILTER (WHERE cancelled) / count(*) AS rate
FROM pairs GROUP BY product_id
