-- standalone
SELECT year(payment_date)::INT AS year, month(payment_date)::INT AS month,
       strip_accents(lower(trim(method))) AS method, count(*) AS payments, sum(amount)::DOUBLE AS amount
FROM (SELECT DISTINCT * FROM payments) GROUP BY 1, 2, 3
