-- Share of residential deals by room count per city.
WITH d AS (SELECT DISTINCT * FROM deal_rows WHERE main_use = '住家用' AND regexp_full_match(rooms, '[0-9]+')),
g AS (
    SELECT c.city_name AS city, CAST(d.rooms AS INTEGER) AS rooms, count(*) AS n
    FROM d LEFT JOIN city_codes c ON c.city_code = split_part(regexp_extract(replace(d.file_path, '\', '/'), '[^/]*$'), '_', 1) GROUP BY 1, 2
)
SELECT city, rooms, n, n / sum(n) OVER (PARTITION BY city) AS share FROM g
