SELECT date_id, customer_id, product_id, employee_id, location_id, order_id, quantity, unit_price, revenue,
       unit_cost, margin, order_status, delivery_date, delivery_days
FROM fact
