-- Every file each download profile should yield.
WITH y AS (SELECT DISTINCT profile, trim(unnest(string_split(years, ','))) AS year FROM download_profiles),
s AS (SELECT DISTINCT profile, trim(unnest(string_split(seasons, ','))) AS season FROM download_profiles),
c AS (
    SELECT DISTINCT profile, replace(trim(unnest(string_split(sale_cities, ','))), '臺', '台') AS name, 'A' AS kind
    FROM download_profiles
    UNION
    SELECT DISTINCT profile, replace(trim(unnest(string_split(presale_cities, ','))), '臺', '台') AS name, 'B' AS kind
    FROM download_profiles
)
SELECT DISTINCT y.profile,
    y.year || s.season || '/' || cc.city_code || '_lvr_land_' || c.kind || '.csv' AS rel_path,
    y.year || s.season AS period, cc.city_code, c.kind
FROM y JOIN s ON y.profile = s.profile JOIN c ON c.profile = y.profile JOIN city_codes cc ON cc.city_name = c.name
WHERE y.year <> '' AND s.season <> '' AND c.name <> ''
