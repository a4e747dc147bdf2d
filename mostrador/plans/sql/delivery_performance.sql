SELECT year, month, count(*) AS orders, min(delivery_days) AS min_days, avg(delivery_days) AS avg_days,
       max(delivery_days) AS max_days
FROM (SELECT DISTINCT year, month, order_id, delivery_days FROM fd WHERE delivery_date IS NOT NULL)
GROUP BY year, month
