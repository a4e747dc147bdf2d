-- standalone
SELECT l.product_id, year(po.order_date)::INT AS year, month(po.order_date)::INT AS month, count(*) AS lines,
       sum(l.quantity)::BIGINT AS units, avg(l.unit_cost)::DOUBLE AS avg_unit_cost,
       (sum(l.quantity * l.unit_cost) / nullif(sum(l.quantity), 0))::DOUBLE AS weighted_unit_cost
FROM purchase_lines l JOIN purchase_orders po USING (purchase_order_id)
WHERE l.product_id IS NOT NULL AND l.unit_cost IS NOT NULL
GROUP BY 1, 2, 3
