-- Distinct residential tower deals (city, ISO date, type, district) with their position,
-- ordered by city and date descending (nulls last), then type and district ascending
-- (nulls first). DuckDB dialect, over the registry tables as views.
WITH base AS (
    SELECT file_path, roc_date, building_type, district, total_floors,
           replace(replace(total_floors, '層', ''), '零', '') AS s
    FROM deal_rows
    WHERE main_use = '住家用' AND starts_with(building_type, '住宅大樓')
),
marks AS (
    SELECT *, instr(s, '百') AS hi, instr(s, '十') AS ti FROM base
),
digits AS (
    SELECT *,
        CASE WHEN hi > 1 THEN instr('一二三四五六七八九', substring(s, hi - 1, 1)) ELSE 0 END AS hd,
        CASE WHEN ti > 1 THEN instr('一二三四五六七八九', substring(s, ti - 1, 1)) ELSE 0 END AS td,
        CASE WHEN length(s) > 0 THEN instr('一二三四五六七八九', substring(s, length(s), 1)) ELSE 0 END AS ld
    FROM marks
),
floors AS (
    SELECT *,
        CASE
            WHEN total_floors IS NULL THEN 1
            WHEN regexp_full_match(s, '[0-9０-９]+')
                THEN TRY_CAST(translate(s, '０１２３４５６７８９', '0123456789') AS INTEGER)
            WHEN hi > 0 AND hd = 0 THEN NULL
            ELSE hd * 100 + CASE WHEN ti > 0 THEN (CASE WHEN td > 0 THEN td ELSE 1 END) * 10 ELSE 0 END + ld
        END AS n_floors
    FROM digits
),
flat AS (
    SELECT DISTINCT
        c.city_name AS city,
        CASE
            WHEN length(f.roc_date) > 4
             AND regexp_full_match(substring(f.roc_date, 1, length(f.roc_date) - 4), '[0-9]+')
            THEN CAST(CAST(substring(f.roc_date, 1, length(f.roc_date) - 4) AS HUGEINT) + 1911 AS VARCHAR)
                 || '-' || substring(f.roc_date, length(f.roc_date) - 3, 2)
                 || '-' || substring(f.roc_date, length(f.roc_date) - 1, 2)
        END AS date,
        f.building_type AS type,
        f.district AS district
    FROM floors f
    LEFT JOIN city_codes c
      ON c.city_code = split_part(regexp_extract(replace(f.file_path, '\', '/'), '[^/]*$'), '_', 1)
    WHERE f.n_floors >= 13
)
SELECT
    row_number() OVER (
        ORDER BY city DESC NULLS LAST, date DESC NULLS LAST, type ASC NULLS FIRST, district ASC NULLS FIRST
    ) AS pos,
    city, date, type, district
FROM flat
