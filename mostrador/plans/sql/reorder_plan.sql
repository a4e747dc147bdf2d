, lead AS (
    SELECT supplier_id, ceil(avg(days))::INT AS lead_days
    FROM (
        SELECT DISTINCT po.purchase_order_id, po.supplier_id, r.receipt_date, r.receipt_date - po.order_date AS days
        FROM purchase_receipts r
        JOIN purchase_lines l ON l.line_id = r.purchase_line_id
        JOIN purchase_orders po USING (purchase_order_id)
        WHERE r.quantity > 0 AND r.receipt_date IS NOT NULL
    )
    GROUP BY supplier_id
),
sold AS (
    SELECT product_id, greatest(sum(quantity), 0) AS n FROM fd
    WHERE calendar_date > DATE '2025-12-31' - 90 AND calendar_date <= DATE '2025-12-31' GROUP BY 1
),
open_lines AS (
    SELECT l.product_id,
           greatest(l.quantity - coalesce((SELECT sum(r.quantity) FROM purchase_receipts r WHERE r.purchase_line_id = l.line_id), 0), 0) AS n
    FROM purchase_lines l JOIN purchase_orders po USING (purchase_order_id)
    WHERE strip_accents(lower(trim(po.status))) = 'pendiente'
),
plan AS (
    SELECT p.product_id, p.supplier_id, p.stock, coalesce(s.n, 0)::BIGINT AS sold_units, lead.lead_days,
           coalesce((SELECT sum(n) FROM open_lines o WHERE o.product_id = p.product_id), 0)::BIGINT AS on_order_units
    FROM products p LEFT JOIN sold s USING (product_id) LEFT JOIN lead ON lead.supplier_id = p.supplier_id
)
SELECT *, CASE WHEN stock IS NOT NULL AND lead_days IS NOT NULL
               THEN greatest(ceil(sold_units * lead_days / 90.0)::BIGINT - stock - on_order_units, 0) END::BIGINT AS reorder_units
FROM plan
