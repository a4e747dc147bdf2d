, m AS (SELECT year, month, sum(revenue) AS revenue FROM fd GROUP BY year, month)
SELECT a.year, a.month, a.revenue, b.revenue AS prev_year_revenue, a.revenue / nullif(b.revenue, 0) - 1 AS growth
FROM m a LEFT JOIN m b ON b.year = a.year - 1 AND b.month = a.month
