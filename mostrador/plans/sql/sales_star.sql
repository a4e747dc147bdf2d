SELECT f.date_id, f.customer_id, f.product_id, f.employee_id, f.location_id, f.order_id, f.quantity, f.unit_price,
       f.revenue, f.unit_cost, f.margin, f.order_status, f.delivery_date, f.delivery_days,
       d.calendar_date, d.year, d.month, p.name AS product_name, p.category_name, p.supplier_name,
       c.name AS customer_name, e.name AS employee_name,
       CASE WHEN l.location_id IS NOT NULL THEN 'Desconocida' END AS city,
       CASE WHEN l.location_id IS NOT NULL THEN 'Desconocida' END AS region,
       CASE WHEN l.location_id IS NOT NULL THEN 'Argentina' END AS country
FROM fact f
LEFT JOIN dim_date d USING (date_id)
LEFT JOIN dim_product p USING (product_id)
LEFT JOIN cust c USING (customer_id)
LEFT JOIN employees e USING (employee_id)
LEFT JOIN loc l USING (location_id)
