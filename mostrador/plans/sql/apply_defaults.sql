-- standalone
SELECT 'products' AS "table", 'stock' AS "column", 'omitted' AS "case", count(*) AS rows, count(*) AS default_rows, 0::BIGINT AS null_rows FROM products
UNION ALL
SELECT 'products' AS "table", 'stock' AS "column", 'present' AS "case", count(*) AS rows, count(*) FILTER (WHERE stock = 0) AS default_rows, count(*) FILTER (WHERE stock IS NULL) AS null_rows FROM products
UNION ALL
SELECT 'sales_orders' AS "table", 'status' AS "column", 'omitted' AS "case", count(*) AS rows, count(*) AS default_rows, 0::BIGINT AS null_rows FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS "table", 'status' AS "column", 'present' AS "case", count(*) AS rows, count(*) FILTER (WHERE status = 'Pendiente') AS default_rows, count(*) FILTER (WHERE status IS NULL) AS null_rows FROM sales_orders
UNION ALL
SELECT 'purchase_orders' AS "table", 'status' AS "column", 'omitted' AS "case", count(*) AS rows, count(*) AS default_rows, 0::BIGINT AS null_rows FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS "table", 'status' AS "column", 'present' AS "case", count(*) AS rows, count(*) FILTER (WHERE status = 'Pendiente') AS default_rows, count(*) FILTER (WHERE status IS NULL) AS null_rows FROM purchase_orders
