-- District names per city that differ only by surrounding white space.
WITH k AS (
    SELECT c.city_name AS city, d.district, regexp_replace(d.district, '^\s+|\s+$', '', 'g') AS trimmed
    FROM deal_rows d LEFT JOIN city_codes c ON c.city_code = split_part(regexp_extract(replace(d.file_path, '\', '/'), '[^/]*$'), '_', 1)
    WHERE d.district IS NOT NULL
)
SELECT city, trimmed, count(DISTINCT district) AS n_spellings, count(*) AS n_rows
FROM k GROUP BY city, trimmed HAVING count(DISTINCT district) > 1
