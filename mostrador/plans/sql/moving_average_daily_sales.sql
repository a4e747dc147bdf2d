, days AS (
    SELECT unnest(generate_series(min(calendar_date), max(calendar_date), INTERVAL 1 DAY))::DATE AS calendar_date FROM fd
),
daily AS (SELECT calendar_date, sum(revenue) AS revenue FROM fd GROUP BY calendar_date)
SELECT d.calendar_date, coalesce(x.revenue, 0) AS revenue,
       avg(coalesce(x.revenue, 0)) OVER (ORDER BY d.calendar_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM days d LEFT JOIN daily x USING (calendar_date)
