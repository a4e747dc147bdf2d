, p AS (
    SELECT product_id, sum(revenue) AS revenue FROM fact WHERE product_id IS NOT NULL
    GROUP BY product_id HAVING sum(revenue) > 0
),
r AS (
    SELECT product_id, revenue, row_number() OVER (ORDER BY revenue DESC, product_id)::INT AS rank,
           revenue / sum(revenue) OVER () AS share
    FROM p
),
c AS (SELECT *, sum(share) OVER (ORDER BY rank) AS cumulative_share FROM r)
SELECT product_id, revenue, rank, share, cumulative_share,
       CASE WHEN cumulative_share - share < 0.8 THEN 'A' WHEN cumulative_share - share < 0.95 THEN 'B' ELSE 'C' END AS class
FROM c
