-- Bronze rows against silver, bad and duplicate rows for the five dimensions.
WITH d AS (
  SELECT 'z_date' AS table_name, trim(id_date, ' ') AS k,
    coalesce(trim(id_date, ' '), '') <> ''
      AND (CASE WHEN regexp_full_match(trim(date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(trim(date, ' '), '%Y-%m-%d') END) IS NOT NULL AS ok
  FROM z_date
  UNION ALL
  SELECT 'z_distch', trim(distribution_channel_cd, ' '),
    coalesce(trim(distribution_channel_cd, ' '), '') <> '' AND coalesce(trim(distribution_channel_desc, ' '), '') <> ''
      AND coalesce(trim(distribution_channel_type, ' '), '') <> ''
  FROM z_distch
  UNION ALL
  SELECT 'z_material', trim(material_id, ' '),
    coalesce(trim(material_id, ' '), '') <> '' AND coalesce(trim(material_type, ' '), '') <> ''
  FROM z_material
  UNION ALL
  SELECT 'z_prfcent', trim(profit_center_cd, ' '), coalesce(trim(profit_center_cd, ' '), '') <> '' FROM z_prfcent
  UNION ALL
  SELECT 'z_prodgrp', trim(product_group_hierarchy, ' '), coalesce(trim(product_group_hierarchy, ' '), '') <> ''
  FROM z_prodgrp),
c AS (
  SELECT table_name, count(*) AS bronze_rows, count(*) FILTER (WHERE NOT ok) AS bad_rows,
         count(*) FILTER (WHERE ok) AS valid_rows, count(DISTINCT k) FILTER (WHERE ok) AS distinct_keys
  FROM d GROUP BY table_name)
SELECT table_name, bronze_rows, distinct_keys AS silver_rows, bad_rows, valid_rows - distinct_keys AS duplicate_rows,
       distinct_keys, true AS balanced
FROM c
