-- Per file, the residential tower rows whose floors, date or city can't be decoded.
WITH c AS (
    SELECT *, translate(total_floors, '層零', '') AS floors, regexp_extract(replace(file_path, '\', '/'), '[^/]*$') AS name
    FROM deal_rows WHERE main_use = '住家用' AND starts_with(building_type, '住宅大樓')
),
f AS (
    SELECT *,
        coalesce(contains(floors, '百') AND NOT regexp_matches(floors, '^[^百]*[一二三四五六七八九]百'), false) AS bad_floors,
        CASE WHEN floors IS NULL THEN 1
            WHEN regexp_full_match(floors, '[0-9０-９]+') THEN TRY_CAST(translate(floors, '０１２３４５６７８９', '0123456789') AS INTEGER)
            ELSE CASE WHEN contains(floors, '百') THEN 100 * instr('一二三四五六七八九', right(string_split(floors, '百')[1], 1)) ELSE 0 END
                + CASE WHEN contains(floors, '十') THEN 10 * greatest(1, CASE WHEN string_split(floors, '十')[1] = '' THEN 0 ELSE instr('一二三四五六七八九', right(string_split(floors, '十')[1], 1)) END) ELSE 0 END
                + CASE WHEN floors = '' THEN 0 ELSE instr('一二三四五六七八九', right(floors, 1)) END
        END AS n
    FROM c
),
r AS (
    SELECT file_path, count(*) FILTER (bad_floors) AS bad_floors,
        count(*) FILTER (NOT bad_floors AND n >= 13 AND NOT coalesce(regexp_full_match(roc_date, '[0-9]+.{4}'), false)) AS bad_dates,
        count(*) FILTER (NOT bad_floors AND n >= 13 AND city_code IS NULL) AS bad_cities
    FROM f LEFT JOIN city_codes ON city_code = split_part(name, '_', 1)
    GROUP BY file_path
)
SELECT * FROM r WHERE bad_floors + bad_dates + bad_cities > 0
