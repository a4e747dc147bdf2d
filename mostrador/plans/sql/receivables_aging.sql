-- standalone
WITH pay AS (
    SELECT invoice_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payments)
    WHERE invoice_id IS NOT NULL AND payment_date <= DATE '2025-12-31' GROUP BY invoice_id
),
open_items AS (
    SELECT i.total - coalesce(p.paid, 0) AS outstanding, datediff('day', i.invoice_date, DATE '2025-12-31') AS age
    FROM invoices i LEFT JOIN pay p USING (invoice_id)
    WHERE i.invoice_date <= DATE '2025-12-31' AND i.total IS NOT NULL
)
SELECT CASE WHEN age >= 91 THEN '91+' WHEN age >= 61 THEN '61-90' WHEN age >= 31 THEN '31-60' ELSE '0-30' END AS bucket,
       count(*) AS invoices, sum(outstanding)::DOUBLE AS outstanding
FROM open_items WHERE outstanding >= 0.01 GROUP BY 1
