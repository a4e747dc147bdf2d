-- standalone
SELECT 'products' AS "table", 'category_id' AS "column", 'categories' AS parent, count(*) AS orphan_values, coalesce(sum(n), 0)::BIGINT AS violations FROM (SELECT category_id AS v, count(*) AS n FROM products WHERE category_id IS NOT NULL GROUP BY 1) WHERE v NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL)
UNION ALL
SELECT 'products' AS "table", 'supplier_id' AS "column", 'suppliers' AS parent, count(*) AS orphan_values, coalesce(sum(n), 0)::BIGINT AS violations FROM (SELECT supplier_id AS v, count(*) AS n FROM products WHERE supplier_id IS NOT NULL GROUP BY 1) WHERE v NOT IN (SELECT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL)
UNION ALL
SELECT 'sales_orders' AS "table", 'customer_id' AS "column", 'customers' AS parent, count(*) AS orphan_values, coalesce(sum(n), 0)::BIGINT AS violations FROM (SELECT customer_id AS v, count(*) AS n FROM sales_orders WHERE customer_id IS NOT NULL GROUP BY 1) WHERE v NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'sales_orders' AS "table", 'employee_id' AS "column", 'employees' AS parent, count(*) AS orphan_values, coalesce(sum(n), 0)::BIGINT AS violations FROM (SELECT employee_id AS v, count(*) AS n FROM sales_orders WHERE employee_id IS NOT NULL GROUP BY 1) WHERE v NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL)
UNION ALL
SELECT 'order_lines' AS "table", 'order_id' AS "column", 'sales_orders' AS parent, count(*) AS orphan_values, coalesce(sum(n), 0)::BIGINT AS violations FROM (SELECT order_id AS v, count(*) AS n FROM order_lines WHERE order_id IS NOT NULL GROUP BY 1) WHERE v NOT IN (SELECT order_id FROM sales_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'order_lines' AS "table", 'product_id' AS "column", 'products' AS parent, count(*) AS orphan_values, coalesce(sum(n), 0)::BIGINT AS violations FROM (SELECT product_id AS v, count(*) AS n FROM order_lines WHERE product_id IS NOT NULL GROUP BY 1) WHERE v NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'invoices' AS "table", 'order_id' AS "column", 'sales_orders' AS parent, count(*) AS orphan_values, coalesce(sum(n), 0)::BIGINT AS violations FROM (SELECT order_id AS v, count(*) AS n FROM invoices WHERE order_id IS NOT NULL GROUP BY 1) WHERE v NOT IN (SELECT order_id FROM sales_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'payments' AS "table", 'invoice_id' AS "column", 'invoices' AS parent, count(*) AS orphan_values, coalesce(sum(n), 0)::BIGINT AS violations FROM (SELECT invoice_id AS v, count(*) AS n FROM payments WHERE invoice_id IS NOT NULL GROUP BY 1) WHERE v NOT IN (SELECT invoice_id FROM invoices WHERE invoice_id IS NOT NULL)
UNION ALL
SELECT 'shipments' AS "table", 'order_id' AS "column", 'sales_orders' AS parent, count(*) AS orphan_values, coalesce(sum(n), 0)::BIGINT AS violations FROM (SELECT order_id AS v, count(*) AS n FROM shipments WHERE order_id IS NOT NULL GROUP BY 1) WHERE v NOT IN (SELECT order_id FROM sales_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'purchase_orders' AS "table", 'supplier_id' AS "column", 'suppliers' AS parent, count(*) AS orphan_values, coalesce(sum(n), 0)::BIGINT AS violations FROM (SELECT supplier_id AS v, count(*) AS n FROM purchase_orders WHERE supplier_id IS NOT NULL GROUP BY 1) WHERE v NOT IN (SELECT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL)
UNION ALL
SELECT 'purchase_lines' AS "table", 'purchase_order_id' AS "column", 'purchase_orders' AS parent, count(*) AS orphan_values, coalesce(sum(n), 0)::BIGINT AS violations FROM (SELECT purchase_order_id AS v, count(*) AS n FROM purchase_lines WHERE purchase_order_id IS NOT NULL GROUP BY 1) WHERE v NOT IN (SELECT purchase_order_id FROM purchase_orders WHERE purchase_order_id IS NOT NULL)
UNION ALL
SELECT 'purchase_lines' AS "table", 'product_id' AS "column", 'products' AS parent, count(*) AS orphan_values, coalesce(sum(n), 0)::BIGINT AS violations FROM (SELECT product_id AS v, count(*) AS n FROM purchase_lines WHERE product_id IS NOT NULL GROUP BY 1) WHERE v NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
