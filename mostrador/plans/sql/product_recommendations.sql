, past AS (
    SELECT customer_id, product_id FROM fd
    WHERE calendar_date < DATE '2025-07-01' AND customer_id IS NOT NULL AND product_id IS NOT NULL
),
popular AS (SELECT product_id, count(*) AS n FROM past GROUP BY 1),
unseen AS (
    SELECT c.customer_id, p.product_id, row_number() OVER (PARTITION BY c.customer_id ORDER BY p.n DESC, p.product_id) AS rank
    FROM (SELECT DISTINCT customer_id FROM past) c CROSS JOIN popular p
    WHERE NOT EXISTS (FROM past b WHERE b.customer_id = c.customer_id AND b.product_id = p.product_id)
)
SELECT customer_id, rank::INT AS rank, product_id FROM unseen WHERE rank <= 5
