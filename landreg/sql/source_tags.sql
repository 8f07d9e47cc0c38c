-- Each source file with its tag, city code, city and row count.
WITH f AS (SELECT file_path, count(*) AS n_rows FROM deal_rows GROUP BY file_path),
p AS (
    SELECT file_path, n_rows,
        regexp_extract(replace(file_path, '\', '/'), '([^/]*)/[^/]*$', 1) AS folder,
        split_part(regexp_extract(replace(file_path, '\', '/'), '[^/]*$'), '.', 1) AS stem
    FROM f
)
SELECT p.file_path,
    concat_ws('_', replace(folder, 'S', '_'), substring(stem, 1, 1), substring(stem, length(stem), 1)) AS source_tag,
    substring(stem, 1, 1) AS city_code, c.city_name AS city, n_rows
FROM p LEFT JOIN city_codes c ON c.city_code = substring(stem, 1, 1)
