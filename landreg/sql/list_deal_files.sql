-- Files named *_lvr_land_*.csv exactly one folder below a batch root, empty ones included.
SELECT file_path, size_bytes FROM deal_files
WHERE regexp_full_match(file_path, '[^/]+/[^/]+/[^/]+/[^/]*_lvr_land_[^/]*\.csv')
