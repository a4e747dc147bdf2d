, body AS (
    SELECT customer_id,
           string_split(regexp_replace(trim(regexp_replace(nfc_normalize(address), ' {2,}', ' ', 'g')), '( - | \().*$', ''), ',') AS parts
    FROM cust WHERE address IS NOT NULL
),
parsed AS (
    SELECT customer_id,
           CASE WHEN len(parts) >= 2 THEN parts[2] END AS raw_city,
           CASE WHEN len(parts) >= 3 THEN parts[3] END AS raw_province
    FROM body
),
named AS (
    SELECT customer_id,
           nullif(array_to_string(list_transform(string_split(lower(trim(regexp_replace(raw_city, ' {2,}', ' ', 'g'))), ' '),
                  lambda w: upper(w[1]) || w[2:]), ' '), '') AS city,
           nullif(array_to_string(list_transform(string_split(lower(trim(regexp_replace(raw_province, ' {2,}', ' ', 'g'))), ' '),
                  lambda w: upper(w[1]) || w[2:]), ' '), '') AS province
    FROM parsed
),
votes AS (
    SELECT city, province, count(*) AS n FROM named WHERE city IS NOT NULL AND province IS NOT NULL GROUP BY 1, 2
),
best AS (
    SELECT city, province AS region FROM votes
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY n DESC, province) = 1
),
cities AS (SELECT DISTINCT city FROM named WHERE city IS NOT NULL)
SELECT row_number() OVER (ORDER BY c.city) AS location_id, c.city, b.region, 'Argentina' AS country
FROM cities c LEFT JOIN best b USING (city)
UNION ALL
SELECT 0, 'Desconocida', 'Desconocida', 'Argentina'
