SELECT (year(f.calendar_date) - year(e.hire_date)
        - CASE WHEN month(f.calendar_date) < month(e.hire_date)
                 OR (month(f.calendar_date) = month(e.hire_date) AND day(f.calendar_date) < day(e.hire_date))
               THEN 1 ELSE 0 END)::INT AS tenure_years,
       count(DISTINCT f.order_id) AS orders, sum(f.revenue) AS revenue
FROM (SELECT f.*, d.calendar_date FROM fact f LEFT JOIN dim_date d USING (date_id)) f JOIN employees e USING (employee_id)
GROUP BY 1
