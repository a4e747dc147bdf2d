SELECT year, month, customer_id, count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units, sum(revenue) AS revenue
FROM fd GROUP BY year, month, customer_id
