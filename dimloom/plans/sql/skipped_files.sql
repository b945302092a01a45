-- Landing files a load does not read, with the first reason that applies.
SELECT path, folder, reason FROM (
  SELECT path, folder,
    CASE
      WHEN folder NOT IN ('z_date', 'z_distch', 'z_material', 'z_prfcent', 'z_prodgrp') THEN 'unconfigured_folder'
      WHEN path <> '/landing/dim/' || folder || '/' || file_name THEN 'nested'
      WHEN lower(file_name) NOT LIKE '%.csv' THEN 'not_csv'
      WHEN file_name LIKE '\_%' ESCAPE '\' OR file_name LIKE '.%' THEN 'hidden_name'
      WHEN size_bytes = 0 THEN 'zero_bytes'
    END AS reason
  FROM landing_files)
WHERE reason IS NOT NULL
