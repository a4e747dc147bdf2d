SELECT p.supplier_id, p.supplier_name, count(DISTINCT f.product_id) AS products_sold, sum(f.quantity)::BIGINT AS units,
       sum(f.revenue) AS revenue, sum(f.margin) AS margin
FROM fact f JOIN dim_product p USING (product_id)
GROUP BY p.supplier_id, p.supplier_name
