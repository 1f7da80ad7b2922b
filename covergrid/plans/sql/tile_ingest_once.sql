-- The tile table after the first load: every row and column plus the caller's key.
SELECT ogc_fid AS tile_id, * FROM speed_tiles
