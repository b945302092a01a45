-- Loadable CSV extracts of the configured folders.
SELECT folder, path, file_name, size_bytes, modified_at
FROM landing_files
WHERE folder IN ('z_date', 'z_distch', 'z_material', 'z_prfcent', 'z_prodgrp')
  AND path = '/landing/dim/' || folder || '/' || file_name
  AND lower(file_name) LIKE '%.csv'
  AND NOT (file_name LIKE '\_%' ESCAPE '\' OR file_name LIKE '.%')
  AND size_bytes > 0
