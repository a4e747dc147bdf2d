SELECT grain, bucket, sum(revenue) AS revenue, count(*) AS lines
FROM (
    SELECT f.revenue, u.grain, u.bucket
    FROM fact f JOIN dim_date d USING (date_id),
    LATERAL (VALUES ('semester', d.semester::VARCHAR), ('quarter', d.quarter::VARCHAR), ('month', d.month::VARCHAR),
                    ('iso_week', d.iso_week::VARCHAR), ('weekday', d.weekday_name),
                    ('weekend', CASE WHEN d.is_weekend THEN 'true' ELSE 'false' END)) u(grain, bucket)
)
GROUP BY grain, bucket
