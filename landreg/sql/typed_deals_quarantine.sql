-- Valid deal rows as typed columns: a real ROC date, integer prices (or none), a decimal building area
-- (or none) and a decodable floor count.
WITH marks AS (
    SELECT *, replace(replace(total_floors, '層', ''), '零', '') AS s FROM deal_rows
),
pos AS (SELECT *, instr(s, '百') AS hi, instr(s, '十') AS ti FROM marks),
digs AS (
    SELECT *,
        CASE WHEN hi > 1 THEN instr('一二三四五六七八九', substring(s, hi - 1, 1)) ELSE 0 END AS hd,
        CASE WHEN ti > 1 THEN instr('一二三四五六七八九', substring(s, ti - 1, 1)) ELSE 0 END AS td,
        CASE WHEN length(s) > 0 THEN instr('一二三四五六七八九', substring(s, length(s), 1)) ELSE 0 END AS ld
    FROM pos
),
dec AS (
    SELECT *,
        CASE
            WHEN total_floors IS NULL THEN 1
            WHEN regexp_full_match(s, '[0-9０-９]+') THEN TRY_CAST(translate(s, '０１２３４５６７８９', '0123456789') AS INTEGER)
            WHEN hi > 0 AND hd = 0 THEN NULL
            ELSE hd * 100 + CASE WHEN ti > 0 THEN (CASE WHEN td > 0 THEN td ELSE 1 END) * 10 ELSE 0 END + ld
        END AS floors,
        NOT (total_floors IS NOT NULL AND NOT regexp_full_match(s, '[0-9０-９]+') AND hi > 0 AND hd = 0) AS floors_ok,
        CASE WHEN length(roc_date) > 4 AND regexp_full_match(substring(roc_date, 1, length(roc_date) - 4), '[0-9]+')
             AND regexp_full_match(right(roc_date, 4), '[0-9]{4}')
             THEN TRY_CAST(CAST(CAST(substring(roc_date, 1, length(roc_date) - 4) AS HUGEINT) + 1911 AS VARCHAR)
                           || '-' || substring(roc_date, length(roc_date) - 3, 2) || '-' || right(roc_date, 2) AS DATE)
        END AS deal_date
    FROM digs
)
SELECT d.file_path, d.serial_no, c.city_name AS city, regexp_extract(d.file_path, '([^/]*)/[^/]*$', 1) AS period,
    d.deal_date, CAST(d.floors AS INTEGER) AS floors,
    CAST(d.total_price_ntd AS BIGINT) AS total_price_ntd, CAST(d.unit_price_ntd_m2 AS BIGINT) AS unit_price_ntd_m2,
    CAST(d.building_area_m2 AS DECIMAL(12,2)) AS building_area_m2
FROM dec d LEFT JOIN city_codes c ON c.city_code = split_part(regexp_extract(d.file_path, '[^/]*$'), '_', 1)
WHERE d.deal_date IS NOT NULL
  AND (d.total_price_ntd IS NULL OR regexp_full_match(d.total_price_ntd, '[0-9]+'))
  AND (d.unit_price_ntd_m2 IS NULL OR regexp_full_match(d.unit_price_ntd_m2, '[0-9]+'))
  AND (d.building_area_m2 IS NULL OR regexp_full_match(d.building_area_m2, '[0-9]{1,10}(\.[0-9]{1,2})?'))
  AND d.floors_ok
