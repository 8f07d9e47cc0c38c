-- Status and data-line count of each expected or present file of every landing batch,
-- against the 'recent' download profile.
WITH manifest AS (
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
),
present AS (
    SELECT split_part(file_path, '/', 1) || '/' || split_part(file_path, '/', 2) AS batch,
        substring(file_path, length(split_part(file_path, '/', 1) || '/' || split_part(file_path, '/', 2)) + 2) AS rel_path,
        file_path, size_bytes
    FROM deal_files
),
expected AS (
    SELECT DISTINCT b.batch, m.rel_path
    FROM (SELECT DISTINCT batch FROM present) b, (SELECT rel_path FROM manifest WHERE profile = 'recent') m
),
heads AS (
    SELECT file_path, max(line) FILTER (WHERE line_no = 1) AS l1, max(line) FILTER (WHERE line_no = 2) AS l2
    FROM deal_lines GROUP BY file_path
),
counts AS (
    SELECT d.file_path, count(*) AS n
    FROM deal_lines d JOIN heads h ON d.file_path = h.file_path
    WHERE h.l2 IS NOT NULL AND d.line IS DISTINCT FROM h.l1 AND d.line IS DISTINCT FROM h.l2
    GROUP BY d.file_path
)
SELECT coalesce(p.batch, e.batch) AS batch, coalesce(p.rel_path, e.rel_path) AS rel_path,
    CASE WHEN e.rel_path IS NULL THEN 'extra' WHEN p.file_path IS NULL THEN 'missing'
         WHEN p.size_bytes > 0 THEN 'loaded' ELSE 'empty' END AS status,
    CAST(CASE WHEN p.size_bytes > 0 THEN coalesce(c.n, 0) ELSE 0 END AS BIGINT) AS n_rows
FROM present p
FULL OUTER JOIN expected e ON p.batch = e.batch AND p.rel_path = e.rel_path
LEFT JOIN counts c ON c.file_path = p.file_path
