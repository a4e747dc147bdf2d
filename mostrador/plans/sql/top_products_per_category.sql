SELECT * FROM (
    SELECT category_id, product_id, revenue, rank() OVER (PARTITION BY category_id ORDER BY revenue DESC)::INT AS rank
    FROM (SELECT p.category_id, f.product_id, sum(f.revenue) AS revenue
          FROM fact f JOIN dim_product p USING (product_id) GROUP BY 1, 2 HAVING sum(f.revenue) IS NOT NULL)
) WHERE rank <= 3
