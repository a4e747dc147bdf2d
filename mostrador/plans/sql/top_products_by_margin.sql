SELECT p.name AS product_name, avg(f.margin) AS avg_margin
FROM fact f JOIN dim_product p USING (product_id)
GROUP BY p.name
HAVING avg(f.margin) IS NOT NULL
ORDER BY avg_margin DESC, product_name ASC NULLS LAST
LIMIT 5
