-- Delimiter vote over the first 4,096 UTF-8 bytes of each loadable file.
WITH files AS (
  SELECT path, regexp_extract_all(substr(hex(encode(content)), 1, 8192), '..') AS bytes
  FROM landing_files
  WHERE folder IN ('z_date', 'z_distch', 'z_material', 'z_prfcent', 'z_prodgrp')
    AND path = '/landing/dim/' || folder || '/' || file_name
    AND lower(file_name) LIKE '%.csv'
    AND NOT (file_name LIKE '\_%' ESCAPE '\' OR file_name LIKE '.%')
    AND size_bytes > 0),
counted AS (
  SELECT path,
    len(list_filter(bytes, lambda b: b = '2C'))::INTEGER AS comma_count,
    len(list_filter(bytes, lambda b: b = '3B'))::INTEGER AS semicolon_count,
    len(list_filter(bytes, lambda b: b = '7C'))::INTEGER AS pipe_count,
    len(list_filter(bytes, lambda b: b = '09'))::INTEGER AS tab_count
  FROM files)
SELECT path, comma_count, semicolon_count, pipe_count, tab_count,
  CASE
    WHEN comma_count >= semicolon_count AND comma_count >= pipe_count AND comma_count >= tab_count THEN ','
    WHEN semicolon_count >= pipe_count AND semicolon_count >= tab_count THEN ';'
    WHEN pipe_count >= tab_count THEN '|'
    ELSE chr(9)
  END AS delimiter
FROM counted
