-- Rejected rows per table, type and failing required columns.
WITH d AS (
  SELECT 'z_date' AS table_name, trim(id_date, ' ') AS k,
    concat_ws(',',
      CASE WHEN coalesce(trim(id_date, ' '), '') = '' THEN 'ID_DATE' END,
      CASE WHEN (CASE WHEN regexp_full_match(trim(date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      THEN try_strptime(trim(date, ' '), '%Y-%m-%d') END) IS NULL THEN 'DATE' END) AS miss
  FROM z_date
  UNION ALL
  SELECT 'z_distch', trim(distribution_channel_cd, ' '),
    concat_ws(',',
      CASE WHEN coalesce(trim(distribution_channel_cd, ' '), '') = '' THEN 'DISTRIBUTION_CHANNEL_CD' END,
      CASE WHEN coalesce(trim(distribution_channel_desc, ' '), '') = '' THEN 'DISTRIBUTION_CHANNEL_DESC' END,
      CASE WHEN coalesce(trim(distribution_channel_type, ' '), '') = '' THEN 'DISTRIBUTION_CHANNEL_TYPE' END)
  FROM z_distch
  UNION ALL
  SELECT 'z_material', trim(material_id, ' '),
    concat_ws(',',
      CASE WHEN coalesce(trim(material_id, ' '), '') = '' THEN 'MATERIAL_ID' END,
      CASE WHEN coalesce(trim(material_type, ' '), '') = '' THEN 'MATERIAL_TYPE' END)
  FROM z_material
  UNION ALL
  SELECT 'z_prfcent', trim(profit_center_cd, ' '),
    CASE WHEN coalesce(trim(profit_center_cd, ' '), '') = '' THEN 'PROFIT_CENTER_CD' ELSE '' END
  FROM z_prfcent
  UNION ALL
  SELECT 'z_prodgrp', trim(product_group_hierarchy, ' '),
    CASE WHEN coalesce(trim(product_group_hierarchy, ' '), '') = '' THEN 'PRODUCT_GROUP_HIERARCHY' ELSE '' END
  FROM z_prodgrp)
SELECT table_name, 'BAD_RECORD' AS quarantine_type, miss AS missing_required_cols, count(*) AS rows
FROM d WHERE miss <> '' GROUP BY table_name, miss
UNION ALL
SELECT table_name, 'DUPLICATE', NULL, count(*) - count(DISTINCT k)
FROM d WHERE miss = '' GROUP BY table_name HAVING count(*) > count(DISTINCT k)
