-- standalone
SELECT 'categories' AS "table", (SELECT count(*) FROM categories) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM categories)) AS distinct_rows, (SELECT count(*) FROM (SELECT category_id FROM (SELECT DISTINCT * FROM categories) GROUP BY category_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'customers' AS "table", (SELECT count(*) FROM customers) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS distinct_rows, (SELECT count(*) FROM (SELECT customer_id FROM (SELECT DISTINCT * FROM customers) GROUP BY customer_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'suppliers' AS "table", (SELECT count(*) FROM suppliers) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM suppliers)) AS distinct_rows, (SELECT count(*) FROM (SELECT supplier_id FROM (SELECT DISTINCT * FROM suppliers) GROUP BY supplier_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'employees' AS "table", (SELECT count(*) FROM employees) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM employees)) AS distinct_rows, (SELECT count(*) FROM (SELECT employee_id FROM (SELECT DISTINCT * FROM employees) GROUP BY employee_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'products' AS "table", (SELECT count(*) FROM products) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS distinct_rows, (SELECT count(*) FROM (SELECT product_id FROM (SELECT DISTINCT * FROM products) GROUP BY product_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'sales_orders' AS "table", (SELECT count(*) FROM sales_orders) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_orders)) AS distinct_rows, (SELECT count(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM sales_orders) GROUP BY order_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'order_lines' AS "table", (SELECT count(*) FROM order_lines) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS distinct_rows, (SELECT count(*) FROM (SELECT line_id FROM (SELECT DISTINCT * FROM order_lines) GROUP BY line_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'invoices' AS "table", (SELECT count(*) FROM invoices) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM invoices)) AS distinct_rows, (SELECT count(*) FROM (SELECT invoice_id FROM (SELECT DISTINCT * FROM invoices) GROUP BY invoice_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'payments' AS "table", (SELECT count(*) FROM payments) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) AS distinct_rows, (SELECT count(*) FROM (SELECT payment_id FROM (SELECT DISTINCT * FROM payments) GROUP BY payment_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'shipments' AS "table", (SELECT count(*) FROM shipments) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM shipments)) AS distinct_rows, (SELECT count(*) FROM (SELECT shipment_id FROM (SELECT DISTINCT * FROM shipments) GROUP BY shipment_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'purchase_orders' AS "table", (SELECT count(*) FROM purchase_orders) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_orders)) AS distinct_rows, (SELECT count(*) FROM (SELECT purchase_order_id FROM (SELECT DISTINCT * FROM purchase_orders) GROUP BY purchase_order_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'purchase_lines' AS "table", (SELECT count(*) FROM purchase_lines) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_lines)) AS distinct_rows, (SELECT count(*) FROM (SELECT line_id FROM (SELECT DISTINCT * FROM purchase_lines) GROUP BY line_id HAVING count(*) > 1)) AS conflicting_keys
