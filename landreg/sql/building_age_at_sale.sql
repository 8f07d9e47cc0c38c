-- Average and maximum building age at transaction per city and building type.
WITH d AS (SELECT DISTINCT * FROM deal_rows),
a AS (
    SELECT split_part(regexp_extract(replace(file_path, '\', '/'), '[^/]*$'), '_', 1) AS code, building_type, CAST((CASE WHEN length(roc_date) > 4 AND regexp_full_match(substring(roc_date, 1, length(roc_date) - 4), '[0-9]+') THEN CAST(substring(roc_date, 1, length(roc_date) - 4) AS HUGEINT) END) - (CASE WHEN length(completed_roc) > 4 AND regexp_full_match(substring(completed_roc, 1, length(completed_roc) - 4), '[0-9]+') THEN CAST(substring(completed_roc, 1, length(completed_roc) - 4) AS HUGEINT) END) AS INTEGER) AS age FROM d
)
SELECT c.city_name AS city, building_type, count(*) AS n, avg(age) AS avg_age, CAST(max(age) AS INTEGER) AS max_age
FROM a LEFT JOIN city_codes c ON c.city_code = a.code WHERE age >= 0 GROUP BY 1, 2
