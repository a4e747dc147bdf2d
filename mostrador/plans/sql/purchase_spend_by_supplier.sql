-- standalone
SELECT po.supplier_id, year(po.order_date)::INT AS year, count(DISTINCT l.purchase_order_id) AS purchase_orders,
       count(*) AS lines, sum(l.quantity)::BIGINT AS units, sum(l.quantity * l.unit_cost)::DOUBLE AS spend,
       count(*) FILTER (WHERE l.unit_cost IS NULL) AS uncosted_lines
FROM purchase_lines l JOIN purchase_orders po USING (purchase_order_id)
WHERE po.status IS NULL OR strip_accents(lower(trim(po.status))) <> 'cancelado'
GROUP BY 1, 2
