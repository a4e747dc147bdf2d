SELECT customer_id, count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units, sum(revenue) AS spend,
       sum(revenue) / count(DISTINCT order_id) AS avg_order_value
FROM fact WHERE customer_id IS NOT NULL GROUP BY customer_id
