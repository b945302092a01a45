-- Loadable files whose content equals another loadable file's.
WITH files AS (
  SELECT path, folder, content
  FROM landing_files
  WHERE folder IN ('z_date', 'z_distch', 'z_material', 'z_prfcent', 'z_prodgrp')
    AND path = '/landing/dim/' || folder || '/' || file_name
    AND lower(file_name) LIKE '%.csv'
    AND NOT (file_name LIKE '\_%' ESCAPE '\' OR file_name LIKE '.%')
    AND size_bytes > 0)
SELECT path, folder, min(path) OVER (PARTITION BY content) AS first_path,
       count(*) OVER (PARTITION BY content) AS copies
FROM files
QUALIFY count(*) OVER (PARTITION BY content) > 1
