-- Land, building and parking counts of each distinct transaction-pieces text.
SELECT deal_units,
    TRY_CAST(nullif(regexp_extract(deal_units, '土地([0-9]+)', 1), '') AS INTEGER) AS land,
    TRY_CAST(nullif(regexp_extract(deal_units, '建物([0-9]+)', 1), '') AS INTEGER) AS buildings,
    TRY_CAST(nullif(regexp_extract(deal_units, '車位([0-9]+)', 1), '') AS INTEGER) AS parking,
    count(*) AS n
FROM deal_rows GROUP BY deal_units
