SELECT customer_id, min(calendar_date) AS first_order, max(calendar_date) AS last_order,
       count(DISTINCT order_id) AS orders, count(DISTINCT order_id) > 1 AS is_repeat,
       CASE WHEN count(DISTINCT order_id) > 1
            THEN datediff('day', min(calendar_date), max(calendar_date)) / (count(DISTINCT order_id) - 1) END AS avg_days_between
FROM fd WHERE customer_id IS NOT NULL GROUP BY customer_id
