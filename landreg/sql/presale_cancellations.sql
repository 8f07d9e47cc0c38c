-- Cancelled presale deals with the cancellation date in the Gregorian calendar.
SELECT serial_no, cancellation, (CASE WHEN (CASE WHEN length(split_part(cancellation, ' ', 1)) > 4 AND regexp_full_match(substring(split_part(cancellation, ' ', 1), 1, length(split_part(cancellation, ' ', 1)) - 4), '[0-9]+') THEN CAST(substring(split_part(cancellation, ' ', 1), 1, length(split_part(cancellation, ' ', 1)) - 4) AS HUGEINT) END) IS NOT NULL THEN CAST((CASE WHEN length(split_part(cancellation, ' ', 1)) > 4 AND regexp_full_match(substring(split_part(cancellation, ' ', 1), 1, length(split_part(cancellation, ' ', 1)) - 4), '[0-9]+') THEN CAST(substring(split_part(cancellation, ' ', 1), 1, length(split_part(cancellation, ' ', 1)) - 4) AS HUGEINT) END) + 1911 AS VARCHAR) || '-' || substring(split_part(cancellation, ' ', 1), length(split_part(cancellation, ' ', 1)) - 3, 2) || '-' || substring(split_part(cancellation, ' ', 1), length(split_part(cancellation, ' ', 1)) - 1, 2) END) AS cancel_iso, count(*) AS n_rows
FROM deal_rows WHERE cancellation IS NOT NULL GROUP BY serial_no, cancellation
