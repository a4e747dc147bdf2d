-- standalone
WITH pay AS (
    SELECT invoice_id, count(*) AS payments, sum(amount) AS paid
    FROM (SELECT DISTINCT * FROM payments) WHERE invoice_id IS NOT NULL GROUP BY invoice_id
)
SELECT i.invoice_id, i.order_id, i.invoice_date, i.total::DOUBLE AS total,
       coalesce(p.payments, 0) AS payments, coalesce(p.paid, 0)::DOUBLE AS paid,
       (i.total - coalesce(p.paid, 0))::DOUBLE AS balance,
       CASE WHEN i.total IS NULL THEN NULL
            WHEN coalesce(p.payments, 0) = 0 THEN 'unpaid'
            WHEN coalesce(p.paid, 0) = i.total THEN 'paid'
            WHEN coalesce(p.paid, 0) < i.total THEN 'partial'
            ELSE 'overpaid' END AS state
FROM invoices i LEFT JOIN pay p USING (invoice_id)
