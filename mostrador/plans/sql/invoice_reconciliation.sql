-- standalone
WITH inv AS (
    SELECT order_id, count(*) AS invoices,
           CASE WHEN count(total) = count(*) THEN sum(total) END AS invoiced
    FROM invoices GROUP BY order_id
),
lines AS (
    SELECT order_id, sum(quantity * unit_price) AS lines_total
    FROM (SELECT DISTINCT * FROM order_lines)
    WHERE unit_price IS NOT NULL AND order_id IS NOT NULL GROUP BY order_id
)
SELECT i.order_id, i.invoices, i.invoiced::DOUBLE AS invoiced,
       coalesce(l.lines_total, 0)::DOUBLE AS lines_total,
       (i.invoiced - coalesce(l.lines_total, 0))::DOUBLE AS difference
FROM inv i LEFT JOIN lines l USING (order_id)
WHERE i.invoices > 1 OR i.invoiced IS NULL OR abs(i.invoiced - coalesce(l.lines_total, 0)) >= 0.01
