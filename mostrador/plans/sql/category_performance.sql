SELECT p.category_id, p.category_name, count(DISTINCT f.product_id) AS products, sum(f.quantity)::BIGINT AS units,
       sum(f.revenue) AS revenue, sum(f.margin) AS margin
FROM fact f JOIN dim_product p USING (product_id)
GROUP BY p.category_id, p.category_name
