-- Median residential unit price of presales against sales per city and Gregorian transaction year.
WITH d AS (SELECT DISTINCT * FROM deal_rows),
priced AS (
    SELECT c.city_name AS city,
        CAST(CAST(substring(d.roc_date, 1, length(d.roc_date) - 4) AS HUGEINT) + 1911 AS INTEGER) AS year,
        right(regexp_replace(regexp_extract(replace(d.file_path, '\', '/'), '[^/]*$'), '\.csv$', ''), 1) AS kind,
        CAST(d.unit_price_ntd_m2 AS BIGINT) AS unit_price
    FROM d LEFT JOIN city_codes c ON c.city_code = split_part(regexp_extract(replace(d.file_path, '\', '/'), '[^/]*$'), '_', 1)
    WHERE d.main_use = '住家用' AND regexp_full_match(d.unit_price_ntd_m2, '[0-9]+') AND TRY_CAST(d.unit_price_ntd_m2 AS HUGEINT) > 0
      AND length(d.roc_date) > 4 AND regexp_full_match(substring(d.roc_date, 1, length(d.roc_date) - 4), '[0-9]+')
)
SELECT city, year, count(*) FILTER (WHERE kind = 'A') AS n_sale, count(*) FILTER (WHERE kind = 'B') AS n_presale,
    CAST(quantile_cont(unit_price, 0.5) FILTER (WHERE kind = 'A') AS DOUBLE) AS median_sale,
    CAST(quantile_cont(unit_price, 0.5) FILTER (WHERE kind = 'B') AS DOUBLE) AS median_presale,
    CAST(quantile_cont(unit_price, 0.5) FILTER (WHERE kind = 'B') AS DOUBLE)
      / CAST(quantile_cont(unit_price, 0.5) FILTER (WHERE kind = 'A') AS DOUBLE) - 1 AS premium
FROM priced GROUP BY city, year
