, sold AS (
    SELECT f.*, sum(quantity) OVER (PARTITION BY product_id ORDER BY date_id, line_id) - quantity AS s
    FROM fact f WHERE quantity > 0 AND product_id IS NOT NULL AND date_id IS NOT NULL
),
stocked AS (
    SELECT l.product_id, l.unit_cost AS paid, r.quantity AS n,
           sum(r.quantity) OVER (PARTITION BY l.product_id ORDER BY r.receipt_date, r.receipt_id) - r.quantity AS b
    FROM purchase_receipts r JOIN purchase_lines l ON l.line_id = r.purchase_line_id
    WHERE r.quantity > 0 AND r.receipt_date IS NOT NULL AND l.product_id IS NOT NULL AND l.unit_cost IS NOT NULL
),
matched AS (
    SELECT line_id, sum(least(s + quantity, b + n) - greatest(s, b)) AS units,
           sum((least(s + quantity, b + n) - greatest(s, b)) * paid) AS paid
    FROM sold JOIN stocked t ON t.product_id = sold.product_id AND s < b + n AND b < s + quantity
    GROUP BY line_id
),
costed AS (
    SELECT sold.*, coalesce(units, 0)::BIGINT AS received_units,
           coalesce(paid, 0)::DOUBLE
           + CASE WHEN quantity > coalesce(units, 0) THEN (quantity - coalesce(units, 0)) * unit_cost ELSE 0 END AS cost
    FROM sold LEFT JOIN matched USING (line_id)
)
SELECT line_id, order_id, product_id, quantity, received_units, cost, quantity * unit_price - cost AS margin FROM costed
