-- standalone
SELECT 'categories' AS "table", 'category_id' AS "column", 'primary_key' AS rule, count(*) AS repeated_values, coalesce(sum(n), 0)::BIGINT AS violations FROM (SELECT category_id, count(*) AS n FROM categories WHERE category_id IS NOT NULL GROUP BY category_id HAVING count(*) > 1)
UNION ALL
SELECT 'customers' AS "table", 'customer_id' AS "column", 'primary_key' AS rule, count(*) AS repeated_values, coalesce(sum(n), 0)::BIGINT AS violations FROM (SELECT customer_id, count(*) AS n FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)
UNION ALL
SELECT 'suppliers' AS "table", 'supplier_id' AS "column", 'primary_key' AS rule, count(*) AS repeated_values, coalesce(sum(n), 0)::BIGINT AS violations FROM (SELECT supplier_id, count(*) AS n FROM suppliers WHERE supplier_id IS NOT NULL GROUP BY supplier_id HAVING count(*) > 1)
UNION ALL
SELECT 'employees' AS "table", 'employee_id' AS "column", 'primary_key' AS rule, count(*) AS repeated_values, coalesce(sum(n), 0)::BIGINT AS violations FROM (SELECT employee_id, count(*) AS n FROM employees WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING count(*) > 1)
UNION ALL
SELECT 'products' AS "table", 'product_id' AS "column", 'primary_key' AS rule, count(*) AS repeated_values, coalesce(sum(n), 0)::BIGINT AS violations FROM (SELECT product_id, count(*) AS n FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)
UNION ALL
SELECT 'sales_orders' AS "table", 'order_id' AS "column", 'primary_key' AS rule, count(*) AS repeated_values, coalesce(sum(n), 0)::BIGINT AS violations FROM (SELECT order_id, count(*) AS n FROM sales_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)
UNION ALL
SELECT 'order_lines' AS "table", 'line_id' AS "column", 'primary_key' AS rule, count(*) AS repeated_values, coalesce(sum(n), 0)::BIGINT AS violations FROM (SELECT line_id, count(*) AS n FROM order_lines WHERE line_id IS NOT NULL GROUP BY line_id HAVING count(*) > 1)
UNION ALL
SELECT 'invoices' AS "table", 'invoice_id' AS "column", 'primary_key' AS rule, count(*) AS repeated_values, coalesce(sum(n), 0)::BIGINT AS violations FROM (SELECT invoice_id, count(*) AS n FROM invoices WHERE invoice_id IS NOT NULL GROUP BY invoice_id HAVING count(*) > 1)
UNION ALL
SELECT 'invoices' AS "table", 'order_id' AS "column", 'unique' AS rule, count(*) AS repeated_values, coalesce(sum(n), 0)::BIGINT AS violations FROM (SELECT order_id, count(*) AS n FROM invoices WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)
UNION ALL
SELECT 'payments' AS "table", 'payment_id' AS "column", 'primary_key' AS rule, count(*) AS repeated_values, coalesce(sum(n), 0)::BIGINT AS violations FROM (SELECT payment_id, count(*) AS n FROM payments WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1)
UNION ALL
SELECT 'shipments' AS "table", 'shipment_id' AS "column", 'primary_key' AS rule, count(*) AS repeated_values, coalesce(sum(n), 0)::BIGINT AS violations FROM (SELECT shipment_id, count(*) AS n FROM shipments WHERE shipment_id IS NOT NULL GROUP BY shipment_id HAVING count(*) > 1)
UNION ALL
SELECT 'shipments' AS "table", 'order_id' AS "column", 'unique' AS rule, count(*) AS repeated_values, coalesce(sum(n), 0)::BIGINT AS violations FROM (SELECT order_id, count(*) AS n FROM shipments WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)
UNION ALL
SELECT 'purchase_orders' AS "table", 'purchase_order_id' AS "column", 'primary_key' AS rule, count(*) AS repeated_values, coalesce(sum(n), 0)::BIGINT AS violations FROM (SELECT purchase_order_id, count(*) AS n FROM purchase_orders WHERE purchase_order_id IS NOT NULL GROUP BY purchase_order_id HAVING count(*) > 1)
UNION ALL
SELECT 'purchase_lines' AS "table", 'line_id' AS "column", 'primary_key' AS rule, count(*) AS repeated_values, coalesce(sum(n), 0)::BIGINT AS violations FROM (SELECT line_id, count(*) AS n FROM purchase_lines WHERE line_id IS NOT NULL GROUP BY line_id HAVING count(*) > 1)
