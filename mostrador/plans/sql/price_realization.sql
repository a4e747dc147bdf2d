SELECT f.product_id, f.year, f.month, count(*) AS lines, avg(f.unit_price) AS avg_unit_price,
       max(p.price) AS list_price, avg(f.unit_price) / max(p.price) AS realization
FROM fd f JOIN dim_product p USING (product_id)
WHERE f.unit_price IS NOT NULL AND p.price > 0
GROUP BY 1, 2, 3
