-- standalone
SELECT 'categories' AS "table", 'name' AS "column", 'too_long' AS rule, count(*) FILTER (WHERE length(name) > 100) AS violations FROM categories
UNION ALL
SELECT 'customers' AS "table", 'name' AS "column", 'too_long' AS rule, count(*) FILTER (WHERE length(name) > 100) AS violations FROM customers
UNION ALL
SELECT 'customers' AS "table", 'email' AS "column", 'too_long' AS rule, count(*) FILTER (WHERE length(email) > 100) AS violations FROM customers
UNION ALL
SELECT 'customers' AS "table", 'phone' AS "column", 'too_long' AS rule, count(*) FILTER (WHERE length(phone) > 20) AS violations FROM customers
UNION ALL
SELECT 'suppliers' AS "table", 'name' AS "column", 'too_long' AS rule, count(*) FILTER (WHERE length(name) > 100) AS violations FROM suppliers
UNION ALL
SELECT 'suppliers' AS "table", 'contact' AS "column", 'too_long' AS rule, count(*) FILTER (WHERE length(contact) > 100) AS violations FROM suppliers
UNION ALL
SELECT 'suppliers' AS "table", 'phone' AS "column", 'too_long' AS rule, count(*) FILTER (WHERE length(phone) > 20) AS violations FROM suppliers
UNION ALL
SELECT 'suppliers' AS "table", 'email' AS "column", 'too_long' AS rule, count(*) FILTER (WHERE length(email) > 100) AS violations FROM suppliers
UNION ALL
SELECT 'employees' AS "table", 'name' AS "column", 'too_long' AS rule, count(*) FILTER (WHERE length(name) > 100) AS violations FROM employees
UNION ALL
SELECT 'employees' AS "table", 'job_title' AS "column", 'too_long' AS rule, count(*) FILTER (WHERE length(job_title) > 50) AS violations FROM employees
UNION ALL
SELECT 'products' AS "table", 'name' AS "column", 'too_long' AS rule, count(*) FILTER (WHERE length(name) > 100) AS violations FROM products
UNION ALL
SELECT 'products' AS "table", 'price' AS "column", 'overflow' AS rule, count(*) FILTER (WHERE abs(price) >= 100000000) AS violations FROM products
UNION ALL
SELECT 'sales_orders' AS "table", 'status' AS "column", 'too_long' AS rule, count(*) FILTER (WHERE length(status) > 20) AS violations FROM sales_orders
UNION ALL
SELECT 'order_lines' AS "table", 'unit_price' AS "column", 'overflow' AS rule, count(*) FILTER (WHERE abs(unit_price) >= 100000000) AS violations FROM order_lines
UNION ALL
SELECT 'invoices' AS "table", 'total' AS "column", 'overflow' AS rule, count(*) FILTER (WHERE abs(total) >= 100000000) AS violations FROM invoices
UNION ALL
SELECT 'payments' AS "table", 'method' AS "column", 'too_long' AS rule, count(*) FILTER (WHERE length(method) > 50) AS violations FROM payments
UNION ALL
SELECT 'payments' AS "table", 'amount' AS "column", 'overflow' AS rule, count(*) FILTER (WHERE abs(amount) >= 100000000) AS violations FROM payments
UNION ALL
SELECT 'shipments' AS "table", 'status' AS "column", 'too_long' AS rule, count(*) FILTER (WHERE length(status) > 20) AS violations FROM shipments
UNION ALL
SELECT 'purchase_orders' AS "table", 'status' AS "column", 'too_long' AS rule, count(*) FILTER (WHERE length(status) > 20) AS violations FROM purchase_orders
UNION ALL
SELECT 'purchase_lines' AS "table", 'unit_cost' AS "column", 'overflow' AS rule, count(*) FILTER (WHERE abs(unit_cost) >= 100000000) AS violations FROM purchase_lines
