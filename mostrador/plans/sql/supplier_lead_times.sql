-- standalone
SELECT supplier_id, count(*) AS deliveries, avg(days) AS avg_days, min(days)::INT AS min_days, max(days)::INT AS max_days
FROM (
    SELECT DISTINCT po.purchase_order_id, po.supplier_id, r.receipt_date, r.receipt_date - po.order_date AS days
    FROM purchase_receipts r
    JOIN purchase_lines l ON l.line_id = r.purchase_line_id
    JOIN purchase_orders po USING (purchase_order_id)
    WHERE r.quantity > 0 AND r.receipt_date IS NOT NULL
)
GROUP BY supplier_id
