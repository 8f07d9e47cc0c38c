-- Per presale project: rows, distinct units, cancellations and price range.
WITH d AS (SELECT DISTINCT * FROM deal_rows WHERE project_name IS NOT NULL)
SELECT c.city_name AS city, d.project_name, count(*) AS n_rows, count(DISTINCT d.unit_no) AS n_units,
    count(d.cancellation) AS n_cancelled,
    min(CASE WHEN regexp_full_match(d.total_price_ntd, '[0-9]+') THEN CAST(d.total_price_ntd AS BIGINT) END) AS min_price,
    max(CASE WHEN regexp_full_match(d.total_price_ntd, '[0-9]+') THEN CAST(d.total_price_ntd AS BIGINT) END) AS max_price
FROM d LEFT JOIN city_codes c ON c.city_code = split_part(regexp_extract(replace(d.file_path, '\', '/'), '[^/]*$'), '_', 1)
GROUP BY 1, 2
