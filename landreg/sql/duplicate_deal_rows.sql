-- Groups of rows equal in every column with more than one copy.
SELECT serial_no, file_path, total_price_ntd, note, copies
FROM (SELECT *, count(*) AS copies FROM deal_rows GROUP BY ALL)
WHERE copies > 1
