-- One row per city and date of the distinct tower rows, events as sorted JSON text.
WITH marks AS (
    SELECT *, replace(replace(total_floors, '層', ''), '零', '') AS s FROM (SELECT * FROM deal_rows WHERE main_use = '住家用' AND starts_with(building_type, '住宅大樓'))
),
pos AS (
    SELECT *, instr(s, '百') AS hi, instr(s, '十') AS ti FROM marks
),
digs AS (
    SELECT *,
        CASE WHEN hi > 1 THEN instr('一二三四五六七八九', substring(s, hi - 1, 1)) ELSE 0 END AS hd,
        CASE WHEN ti > 1 THEN instr('一二三四五六七八九', substring(s, ti - 1, 1)) ELSE 0 END AS td,
        CASE WHEN length(s) > 0 THEN instr('一二三四五六七八九', substring(s, length(s), 1)) ELSE 0 END AS ld
    FROM pos
),
decoded AS (
    SELECT *,
        CASE
            WHEN total_floors IS NULL THEN 1
            WHEN regexp_full_match(s, '[0-9０-９]+') THEN TRY_CAST(translate(s, '０１２３４５６７８９', '0123456789') AS INTEGER)
            WHEN hi > 0 AND hd = 0 THEN NULL
            ELSE hd * 100 + CASE WHEN ti > 0 THEN (CASE WHEN td > 0 THEN td ELSE 1 END) * 10 ELSE 0 END + ld
        END AS floors,
        NOT (total_floors IS NOT NULL AND NOT regexp_full_match(s, '[0-9０-９]+') AND hi > 0 AND hd = 0) AS valid
    FROM digs
),
flat AS (
    SELECT DISTINCT c.city_name AS city, (CASE WHEN (CASE WHEN length(d.roc_date) > 4 AND regexp_full_match(substring(d.roc_date, 1, length(d.roc_date) - 4), '[0-9]+') THEN CAST(substring(d.roc_date, 1, length(d.roc_date) - 4) AS HUGEINT) END) IS NOT NULL THEN CAST((CASE WHEN length(d.roc_date) > 4 AND regexp_full_match(substring(d.roc_date, 1, length(d.roc_date) - 4), '[0-9]+') THEN CAST(substring(d.roc_date, 1, length(d.roc_date) - 4) AS HUGEINT) END) + 1911 AS VARCHAR) || '-' || substring(d.roc_date, length(d.roc_date) - 3, 2) || '-' || substring(d.roc_date, length(d.roc_date) - 1, 2) END) AS date, d.building_type AS type, d.district AS district
    FROM decoded d LEFT JOIN city_codes c ON c.city_code = split_part(regexp_extract(replace(d.file_path, '\', '/'), '[^/]*$'), '_', 1)
    WHERE d.floors >= 13
)
SELECT city, date,
    to_json(list({'type': type, 'district': district} ORDER BY type ASC NULLS FIRST, district ASC NULLS FIRST))::VARCHAR AS events,
    CAST(count(*) AS INTEGER) AS n_events
FROM flat GROUP BY city, date
