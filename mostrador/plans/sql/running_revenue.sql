SELECT calendar_date, daily_revenue,
       sum(daily_revenue) OVER (PARTITION BY year(calendar_date) ORDER BY calendar_date) AS ytd_revenue
FROM (SELECT calendar_date, coalesce(sum(revenue), 0) AS daily_revenue FROM fd GROUP BY calendar_date)
