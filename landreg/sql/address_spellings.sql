-- Pairs of street addresses of a district with the same numbers and at least three quarters of their character pairs in common.
WITH s AS (
    SELECT DISTINCT city_name AS city, regexp_replace(district, '^\s+|\s+$', '', 'g') AS district, string_split(address, '號')[1] || '號' AS address
    FROM deal_rows LEFT JOIN city_codes ON city_code = split_part(regexp_extract(replace(file_path, '\', '/'), '[^/]*$'), '_', 1)
    WHERE district IS NOT NULL AND contains(address, '號')
),
p AS (
    SELECT *, regexp_extract_all(address, '[0-9]+') AS numbers,
        list_distinct([substring(address, i, 2) FOR i IN range(1, length(address))]) AS pairs
    FROM s
),
m AS (
    SELECT a.city, a.district, a.address AS address_a, b.address AS address_b,
        len(list_intersect(a.pairs, b.pairs)) AS common, len(list_distinct(list_concat(a.pairs, b.pairs))) AS either
    FROM p a JOIN p b ON a.city IS NOT DISTINCT FROM b.city AND a.district = b.district AND a.numbers = b.numbers AND a.address < b.address
)
SELECT city, district, address_a, address_b, common / either AS similarity FROM m WHERE 100 * common >= 75 * either
