SELECT e.employee_id, e.name, e.job_title, coalesce(a.orders, 0) AS orders,
       CASE WHEN a.employee_id IS NULL THEN 0.0 ELSE a.revenue END AS revenue,
       CASE WHEN a.employee_id IS NULL THEN 0.0 ELSE a.margin END AS margin,
       a.revenue / nullif(coalesce(a.orders, 0), 0) AS revenue_per_order
FROM employees e
LEFT JOIN (SELECT employee_id, count(DISTINCT order_id) AS orders, sum(revenue) AS revenue, sum(margin) AS margin
           FROM fact WHERE employee_id IS NOT NULL GROUP BY employee_id) a USING (employee_id)
