-- Extracts that arrived one or more days after the date in their name.
WITH files AS (
  SELECT path, folder, file_name, modified_at,
    regexp_replace(file_name, '\.[^.]*$', '') AS base
  FROM landing_files
  WHERE folder IN ('z_date', 'z_distch', 'z_material', 'z_prfcent', 'z_prodgrp')
    AND path = '/landing/dim/' || folder || '/' || file_name
    AND lower(file_name) LIKE '%.csv'
    AND NOT (file_name LIKE '\_%' ESCAPE '\' OR file_name LIKE '.%')
    AND size_bytes > 0),
parts AS (
  SELECT path, folder, modified_at,
    list_filter(string_split(base, '_'),
                lambda p: regexp_full_match(p, '[0-9]{8}') AND try_strptime(p, '%Y%m%d') IS NOT NULL) AS ds
  FROM files),
dated AS (
  SELECT path, folder, strptime(ds[1], '%Y%m%d')::DATE AS extract_date,
         (modified_at AT TIME ZONE 'UTC')::DATE AS arrival_date
  FROM parts WHERE len(ds) > 0)
SELECT path, folder, extract_date, arrival_date, (arrival_date - extract_date)::INTEGER AS days_late
FROM dated WHERE arrival_date - extract_date >= 1
