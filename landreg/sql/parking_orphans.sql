-- Parking serial numbers matching no deal row, with their parking row counts.
SELECT serial_no, count(*) AS n_rows FROM deal_parking
WHERE serial_no NOT IN (SELECT serial_no FROM deal_rows WHERE serial_no IS NOT NULL)
GROUP BY serial_no
