SELECT location_id, 'Desconocida' AS city, 'Desconocida' AS region, 'Argentina' AS country FROM loc
