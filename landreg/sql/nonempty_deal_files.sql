-- Files a run would read, without zero-byte files.
SELECT file_path, size_bytes FROM deal_files
WHERE regexp_full_match(file_path, '[^/]+/[^/]+/[^/]+/[^/]*_lvr_land_[^/]*\.csv') AND size_bytes > 0
