, baskets AS (SELECT DISTINCT order_id, product_id FROM fact WHERE product_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id)::DOUBLE AS n FROM baskets),
singles AS (SELECT product_id, count(*) AS c FROM baskets GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT p.product_a, p.product_b, p.orders, p.orders / n.n AS support, p.orders / sa.c AS confidence,
       (p.orders / n.n) / ((sa.c / n.n) * (sb.c / n.n)) AS lift
FROM pairs p, n
JOIN singles sa ON sa.product_id = p.product_a
JOIN singles sb ON sb.product_id = p.product_b
