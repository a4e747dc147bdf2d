SELECT year, month, count(DISTINCT order_id) AS orders,
       count(DISTINCT CASE WHEN delivery_date IS NOT NULL THEN order_id END) AS delivered,
       count(DISTINCT CASE WHEN delivery_date IS NOT NULL THEN order_id END) / count(DISTINCT order_id) AS rate
FROM fd GROUP BY year, month
