, dims AS (
    SELECT 'date' AS k, date_id AS id FROM dim_date
    UNION ALL SELECT 'customer', customer_id FROM cust
    UNION ALL SELECT 'product', product_id FROM dim_product
    UNION ALL SELECT 'employee', employee_id FROM employees
    UNION ALL SELECT 'location', location_id FROM loc
),
fk AS (
    SELECT 'date' AS k, date_id AS id FROM fact
    UNION ALL SELECT 'customer', customer_id FROM fact
    UNION ALL SELECT 'product', product_id FROM fact
    UNION ALL SELECT 'employee', employee_id FROM fact
    UNION ALL SELECT 'location', location_id FROM fact
),
orphans AS (
    SELECT k || '_orphan' AS "check", count(*) AS violations
    FROM fk WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dims d WHERE d.k = fk.k AND d.id = fk.id)
    GROUP BY k
),
kinds AS (SELECT unnest(['date', 'customer', 'product', 'employee', 'location']) AS k),
fx AS (SELECT f.*, d.calendar_date AS order_date FROM fact f LEFT JOIN dim_date d USING (date_id))
SELECT k || '_orphan' AS "check", coalesce(o.violations, 0) AS violations
FROM kinds LEFT JOIN orphans o ON o."check" = k || '_orphan'
UNION ALL SELECT 'date_null', count(*) FILTER (WHERE date_id IS NULL) FROM fact
UNION ALL SELECT 'dimension_key_repeat', coalesce(sum(n), 0)::BIGINT FROM (SELECT count(*) AS n FROM dims GROUP BY k, id HAVING count(*) > 1)
UNION ALL SELECT 'date_key_gap', (SELECT count(*) FROM dim_date) - (SELECT count(DISTINCT date_id) FROM dim_date WHERE date_id BETWEEN 1 AND (SELECT count(*) FROM dim_date))
UNION ALL SELECT 'revenue_mismatch', count(*) FILTER (
    WHERE abs(revenue - quantity * unit_price) > 1e-6 * greatest(abs(quantity * unit_price), abs(revenue))) FROM fact
UNION ALL SELECT 'margin_mismatch', count(*) FILTER (
    WHERE abs(margin - (revenue - quantity * unit_cost)) > 1e-6 * greatest(abs(revenue - quantity * unit_cost), abs(margin))) FROM fact
UNION ALL SELECT 'delivery_days_mismatch', count(*) FILTER (
    WHERE CASE WHEN delivery_date IS NULL THEN delivery_days <> 0
               ELSE delivery_days <> datediff('day', order_date, delivery_date) END) FROM fx
