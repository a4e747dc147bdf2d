, o AS (SELECT order_id, sum(revenue) AS value FROM fact GROUP BY order_id HAVING sum(revenue) IS NOT NULL)
SELECT CASE WHEN value < 1 THEN 0.0 ELSE pow(10, floor(log10(value))) END AS band_floor,
       count(*) AS orders, sum(value) AS revenue
FROM o GROUP BY 1
