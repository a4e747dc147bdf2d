SELECT year, month, product_id, sum(quantity)::BIGINT AS units, sum(revenue) AS revenue, count(*) AS lines
FROM fd GROUP BY year, month, product_id
