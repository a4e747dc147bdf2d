, cm AS (SELECT DISTINCT customer_id, year * 12 + month - 1 AS ym FROM fd WHERE customer_id IS NOT NULL),
f AS (SELECT *, min(ym) OVER (PARTITION BY customer_id) AS first_ym FROM cm),
a AS (SELECT first_ym, ym - first_ym AS month_offset, count(*) AS active FROM f GROUP BY 1, 2),
s AS (SELECT first_ym, active AS cohort_size FROM a WHERE month_offset = 0)
SELECT printf('%04d-%02d', (a.first_ym // 12)::INT, (a.first_ym % 12 + 1)::INT) AS cohort, a.month_offset::INT AS month_offset,
       s.cohort_size, a.active, a.active / s.cohort_size AS retention
FROM a JOIN s USING (first_ym)
