-- standalone
SELECT 'categories' AS "table", 'category_id' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE category_id IS NULL) AS violations FROM categories
UNION ALL
SELECT 'categories' AS "table", 'name' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE name IS NULL) AS violations FROM categories
UNION ALL
SELECT 'customers' AS "table", 'customer_id' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM customers
UNION ALL
SELECT 'customers' AS "table", 'name' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE name IS NULL) AS violations FROM customers
UNION ALL
SELECT 'suppliers' AS "table", 'supplier_id' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE supplier_id IS NULL) AS violations FROM suppliers
UNION ALL
SELECT 'suppliers' AS "table", 'name' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE name IS NULL) AS violations FROM suppliers
UNION ALL
SELECT 'employees' AS "table", 'employee_id' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE employee_id IS NULL) AS violations FROM employees
UNION ALL
SELECT 'employees' AS "table", 'name' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE name IS NULL) AS violations FROM employees
UNION ALL
SELECT 'products' AS "table", 'product_id' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE product_id IS NULL) AS violations FROM products
UNION ALL
SELECT 'products' AS "table", 'name' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE name IS NULL) AS violations FROM products
UNION ALL
SELECT 'products' AS "table", 'price' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE price IS NULL) AS violations FROM products
UNION ALL
SELECT 'sales_orders' AS "table", 'order_id' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE order_id IS NULL) AS violations FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS "table", 'order_date' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE order_date IS NULL) AS violations FROM sales_orders
UNION ALL
SELECT 'order_lines' AS "table", 'line_id' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE line_id IS NULL) AS violations FROM order_lines
UNION ALL
SELECT 'order_lines' AS "table", 'quantity' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE quantity IS NULL) AS violations FROM order_lines
UNION ALL
SELECT 'order_lines' AS "table", 'unit_price' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE unit_price IS NULL) AS violations FROM order_lines
UNION ALL
SELECT 'invoices' AS "table", 'invoice_id' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE invoice_id IS NULL) AS violations FROM invoices
UNION ALL
SELECT 'invoices' AS "table", 'invoice_date' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE invoice_date IS NULL) AS violations FROM invoices
UNION ALL
SELECT 'invoices' AS "table", 'total' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE total IS NULL) AS violations FROM invoices
UNION ALL
SELECT 'payments' AS "table", 'payment_id' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE payment_id IS NULL) AS violations FROM payments
UNION ALL
SELECT 'payments' AS "table", 'payment_date' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE payment_date IS NULL) AS violations FROM payments
UNION ALL
SELECT 'payments' AS "table", 'amount' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE amount IS NULL) AS violations FROM payments
UNION ALL
SELECT 'shipments' AS "table", 'shipment_id' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE shipment_id IS NULL) AS violations FROM shipments
UNION ALL
SELECT 'purchase_orders' AS "table", 'purchase_order_id' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE purchase_order_id IS NULL) AS violations FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS "table", 'order_date' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE order_date IS NULL) AS violations FROM purchase_orders
UNION ALL
SELECT 'purchase_lines' AS "table", 'line_id' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE line_id IS NULL) AS violations FROM purchase_lines
UNION ALL
SELECT 'purchase_lines' AS "table", 'quantity' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE quantity IS NULL) AS violations FROM purchase_lines
