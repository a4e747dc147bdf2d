-- Every earlier purchase price of the sold product, of which the last one is kept.
, sale AS (
    SELECT f.line_id, f.order_id, f.product_id, f.quantity, f.unit_price, d.calendar_date AS order_date
    FROM fact f JOIN dim_date d USING (date_id)
),
price AS (
    SELECT p.product_id, p.unit_cost::DOUBLE AS cost, o.order_date AS cost_date, p.line_id AS bought
    FROM purchase_lines p JOIN purchase_orders o USING (purchase_order_id)
    WHERE p.product_id IS NOT NULL AND p.unit_cost IS NOT NULL
),
costed AS (
    SELECT s.*, coalesce(p.cost, 0.7 * s.unit_price) AS unit_cost, p.cost_date
    FROM sale s LEFT JOIN price p ON p.product_id = s.product_id AND p.cost_date <= s.order_date
    QUALIFY row_number() OVER (PARTITION BY s.line_id ORDER BY p.cost_date DESC NULLS LAST, p.bought DESC) = 1
)
SELECT line_id, order_id, product_id, quantity, unit_cost, cost_date, quantity * (unit_price - unit_cost) AS margin
FROM costed
