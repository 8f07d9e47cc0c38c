-- Each distinct ROC date text, its ISO text, whether it is a real date, and its row count.
WITH g AS (SELECT roc_date, count(*) AS n FROM deal_rows GROUP BY roc_date),
i AS (SELECT roc_date, n, (CASE WHEN (CASE WHEN length(roc_date) > 4 AND regexp_full_match(substring(roc_date, 1, length(roc_date) - 4), '[0-9]+') THEN CAST(substring(roc_date, 1, length(roc_date) - 4) AS HUGEINT) END) IS NOT NULL THEN CAST((CASE WHEN length(roc_date) > 4 AND regexp_full_match(substring(roc_date, 1, length(roc_date) - 4), '[0-9]+') THEN CAST(substring(roc_date, 1, length(roc_date) - 4) AS HUGEINT) END) + 1911 AS VARCHAR) || '-' || substring(roc_date, length(roc_date) - 3, 2) || '-' || substring(roc_date, length(roc_date) - 1, 2) END) AS iso FROM g)
SELECT roc_date, iso,
    coalesce(regexp_full_match(iso, '[0-9]+-[0-9]{2}-[0-9]{2}')
      AND TRY_CAST(split_part(iso, '-', 2) AS INTEGER) BETWEEN 1 AND 12
      AND TRY_CAST(split_part(iso, '-', 1) AS BIGINT) >= 1
      AND TRY_CAST(split_part(iso, '-', 3) AS INTEGER) BETWEEN 1 AND
          CASE TRY_CAST(split_part(iso, '-', 2) AS INTEGER)
              WHEN 2 THEN CASE WHEN (TRY_CAST(split_part(iso, '-', 1) AS BIGINT) % 4 = 0 AND TRY_CAST(split_part(iso, '-', 1) AS BIGINT) % 100 <> 0)
                                 OR TRY_CAST(split_part(iso, '-', 1) AS BIGINT) % 400 = 0 THEN 29 ELSE 28 END
              WHEN 4 THEN 30 WHEN 6 THEN 30 WHEN 9 THEN 30 WHEN 11 THEN 30 ELSE 31 END, false) AS real_date,
    n
FROM i
