SELECT concat_ws(',', CASE WHEN grouping(p.category_name) = 1 THEN 'category_name' END,
                      CASE WHEN grouping(f.quarter) = 1 THEN 'quarter' END,
                      CASE WHEN grouping(f.year) = 1 THEN 'year' END) AS rolled_up,
       p.category_name, f.year, f.quarter, sum(f.revenue) AS revenue, sum(f.quantity)::BIGINT AS units
FROM fd f JOIN dim_product p USING (product_id)
GROUP BY CUBE (p.category_name, f.year, f.quarter)
