-- The stock at the end of every single day, carried from day to day.
, receipt AS (
    SELECT l.product_id, r.receipt_date AS day, r.quantity
    FROM purchase_receipts r JOIN purchase_lines l ON l.line_id = r.purchase_line_id
    WHERE l.product_id IS NOT NULL AND r.receipt_date <= DATE '2025-12-31'
),
record AS (SELECT product_id, min(day) AS opened FROM receipt GROUP BY product_id),
moved AS (
    SELECT product_id, day, sum(quantity) AS net FROM (
        SELECT * FROM receipt
        UNION ALL
        SELECT f.product_id, d.calendar_date, -f.quantity FROM fact f JOIN dim_date d USING (date_id)
        WHERE lower(strip_accents(trim(f.order_status))) IS DISTINCT FROM 'cancelado'
    ) GROUP BY product_id, day
),
days AS (
    SELECT r.product_id, d.day::DATE AS day, coalesce(m.net, 0)::BIGINT AS net
    FROM record r, generate_series(r.opened, DATE '2025-12-31', INTERVAL 1 DAY) AS d(day)
    LEFT JOIN moved m ON m.product_id = r.product_id AND m.day = d.day::DATE
),
nets AS (SELECT product_id, list(day ORDER BY day) AS day, list(net ORDER BY day) AS net FROM days GROUP BY product_id),
stocks AS (
    SELECT product_id, day,
           list_transform(range(1, len(net) + 1), lambda i: list_reduce(net[1:i], lambda a, b: greatest(a + b, 0), 0::BIGINT)) AS stock
    FROM nets
),
empty AS (
    SELECT product_id, day, day - row_number() OVER (PARTITION BY product_id ORDER BY day)::INT AS island
    FROM (SELECT product_id, unnest(day) AS day, unnest(stock) AS stock FROM stocks) WHERE stock = 0
)
SELECT product_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days FROM empty GROUP BY product_id, island
