SELECT *, (month = 1 AND day = 1) OR (month = 5 AND day = 1) OR (month = 12 AND day = 25) AS is_holiday FROM dim_date
