-- standalone
SELECT year(order_date)::INT AS year, month(order_date)::INT AS month, strip_accents(lower(trim(status))) AS status,
       count(*) AS orders, count(DISTINCT status) AS variants
FROM sales_orders WHERE order_date IS NOT NULL GROUP BY 1, 2, 3
