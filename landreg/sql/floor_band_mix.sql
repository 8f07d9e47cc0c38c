-- Row counts per city and building-height band, exact duplicate rows once.
WITH marks AS (
    SELECT *, replace(replace(total_floors, '層', ''), '零', '') AS s FROM (SELECT DISTINCT * FROM deal_rows)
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
)
SELECT c.city_name AS city,
    CAST(CASE WHEN floors >= 31 THEN 31 WHEN floors >= 21 THEN 21 WHEN floors >= 13 THEN 13 WHEN floors >= 11 THEN 11
              WHEN floors >= 6 THEN 6 WHEN floors >= 1 THEN 1 ELSE 0 END AS INTEGER) AS band,
    count(*) AS n
FROM decoded LEFT JOIN city_codes c ON c.city_code = split_part(regexp_extract(replace(decoded.file_path, '\', '/'), '[^/]*$'), '_', 1)
WHERE floors IS NOT NULL GROUP BY 1, 2
