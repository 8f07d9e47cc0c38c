-- Null and blank counts per source file and column.
WITH u AS (
    FROM deal_rows UNPIVOT INCLUDE NULLS (v FOR "column" IN (COLUMNS(* EXCLUDE (file_path))))
)
SELECT file_path, "column", count(*) AS n_rows, count(*) FILTER (WHERE v IS NULL) AS n_null,
    count(*) FILTER (WHERE v IS NOT NULL AND regexp_full_match(v, '\s*')) AS n_blank
FROM u GROUP BY file_path, "column"
