SELECT year, month, sum(revenue) AS total_sales FROM fd GROUP BY year, month ORDER BY year, month
