-- Each path's delivery with the greatest landing time, then id.
SELECT * FROM export_drops
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, drop_id DESC) = 1
