-- The star schema as DuckDB common table expressions, over the operational
-- tables registered as views under their own names.
WITH
cust AS (
    SELECT customer_id, name, email, phone, address
    FROM (SELECT DISTINCT * FROM customers)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY name ASC NULLS LAST, email ASC NULLS LAST, phone ASC NULLS LAST, address ASC NULLS LAST) = 1
),
addr AS (
    SELECT address, min(customer_id) AS first_customer FROM cust WHERE address IS NOT NULL GROUP BY address
),
loc AS (SELECT address, row_number() OVER (ORDER BY first_customer) AS location_id FROM addr),
cust_loc AS (SELECT c.customer_id, l.location_id FROM cust c JOIN loc l ON c.address = l.address),
obs AS (
    SELECT order_date AS d FROM sales_orders
    UNION SELECT ship_date FROM shipments
    UNION SELECT delivery_date FROM shipments
),
dim_date AS (
    SELECT d AS calendar_date,
           row_number() OVER (ORDER BY d) AS date_id,
           day(d)::INT AS day, month(d)::INT AS month, year(d)::INT AS year, quarter(d)::INT AS quarter,
           CASE WHEN month(d) <= 6 THEN 1 ELSE 2 END AS semester,
           ['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre','Octubre','Noviembre','Diciembre'][month(d)] AS month_name,
           ['Lunes','Martes','Miércoles','Jueves','Viernes','Sábado','Domingo'][isodow(d)] AS weekday_name,
           isodow(d) >= 6 AS is_weekend,
           weekofyear(d)::INT AS iso_week
    FROM obs WHERE d IS NOT NULL
),
ship AS (
    SELECT order_id, delivery_date FROM shipments WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY shipment_id) = 1
),
cost AS (
    SELECT product_id, sum(unit_cost)::DOUBLE / nullif(count(unit_cost), 0) AS avg_cost, count(unit_cost) AS lines
    FROM purchase_lines WHERE product_id IS NOT NULL GROUP BY product_id
),
lines AS (SELECT DISTINCT * FROM order_lines WHERE order_id IS NOT NULL),
fact_lines AS (
    SELECT dd.date_id, o.customer_id, l.product_id, o.employee_id, coalesce(cl.location_id, 1) AS location_id,
           o.order_id, l.quantity, l.unit_price::DOUBLE AS unit_price,
           (l.quantity * l.unit_price)::DOUBLE AS revenue,
           coalesce(c.avg_cost, (l.unit_price * 0.7)::DOUBLE) AS unit_cost,
           o.status AS order_status, s.delivery_date,
           coalesce(datediff('day', o.order_date, s.delivery_date), 0)::INT AS delivery_days,
           l.line_id
    FROM lines l
    JOIN sales_orders o ON l.order_id = o.order_id
    LEFT JOIN ship s ON s.order_id = o.order_id
    LEFT JOIN dim_date dd ON dd.calendar_date = o.order_date
    LEFT JOIN cust_loc cl ON cl.customer_id = o.customer_id
    LEFT JOIN cost c ON c.product_id = l.product_id
),
fact AS (SELECT *, revenue - quantity * unit_cost AS margin FROM fact_lines),
dim_product AS (
    SELECT p.product_id, p.name, p.price::DOUBLE AS price, p.stock, p.category_id,
           coalesce(c.name, 'Sin Categoría') AS category_name, p.supplier_id,
           coalesce(s.name, 'Sin Proveedor') AS supplier_name
    FROM products p
    LEFT JOIN categories c ON c.category_id = p.category_id
    LEFT JOIN suppliers s ON s.supplier_id = p.supplier_id
),
fd AS (SELECT f.*, d.calendar_date, d.year, d.month, d.quarter FROM fact f JOIN dim_date d USING (date_id))
