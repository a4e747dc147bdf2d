, cm AS (
    SELECT customer_id, year, month, year * 12 + month - 1 AS ym, sum(revenue) AS revenue
    FROM fd WHERE customer_id IS NOT NULL GROUP BY 1, 2, 3
),
f AS (SELECT *, min(ym) OVER (PARTITION BY customer_id) AS first_ym FROM cm)
SELECT year, month, count(*) FILTER (WHERE ym = first_ym) AS new_customers,
       count(*) FILTER (WHERE ym > first_ym) AS returning_customers,
       coalesce(sum(revenue) FILTER (WHERE ym = first_ym), 0) AS new_revenue,
       coalesce(sum(revenue) FILTER (WHERE ym > first_ym), 0) AS returning_revenue
FROM f GROUP BY year, month
