SELECT * FROM (
    SELECT year, month, employee_id, revenue, rank() OVER (PARTITION BY year, month ORDER BY revenue DESC)::INT AS rank
    FROM (SELECT year, month, employee_id, sum(revenue) AS revenue FROM fd
          WHERE employee_id IS NOT NULL GROUP BY 1, 2, 3 HAVING sum(revenue) IS NOT NULL)
) WHERE rank <= 3
