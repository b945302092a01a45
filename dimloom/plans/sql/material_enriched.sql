-- Silver materials with their hierarchy level codes and English-preferred descriptions.
WITH m AS (
SELECT * FROM (
  SELECT trim(material_id, ' ') AS MATERIAL_ID, trim(material_type, ' ') AS MATERIAL_TYPE,
    trim(material_desc, ' ') AS MATERIAL_DESC, trim(product_hierarchy, ' ') AS PRODUCT_HIERARCHY,
    row_number() OVER (PARTITION BY trim(material_id, ' ') ORDER BY _source_file,
      trim(material_type, ' ') NULLS FIRST, trim(material_desc, ' ') NULLS FIRST, trim(material_group, ' ') NULLS FIRST,
      trim(base_uom, ' ') NULLS FIRST, trim(product_hierarchy, ' ') NULLS FIRST, trim(net_price, ' ') NULLS FIRST,
      trim(gross_weight, ' ') NULLS FIRST, trim(created_on, ' ') NULLS FIRST, trim(changed_on, ' ') NULLS FIRST,
      trim(deletion_flag, ' ') NULLS FIRST, trim(division, ' ') NULLS FIRST) AS rn
  FROM z_material
  WHERE coalesce(trim(material_id, ' '), '') <> '' AND coalesce(trim(material_type, ' '), '') <> '')
WHERE rn = 1),
nd AS (
  SELECT trim(product_group_hierarchy, ' ') AS code,
    coalesce(min(trim(description, ' ')) FILTER (WHERE upper(trim(language, ' ')) = 'EN'),
             min(trim(description, ' '))) AS description
  FROM z_prodgrp WHERE coalesce(trim(product_group_hierarchy, ' '), '') <> '' GROUP BY 1),
c AS (
  SELECT MATERIAL_ID, MATERIAL_TYPE, MATERIAL_DESC,
    CASE WHEN coalesce(PRODUCT_HIERARCHY, '') <> '' THEN substr(PRODUCT_HIERARCHY, 1, 5) END AS level1_code,
    CASE WHEN coalesce(PRODUCT_HIERARCHY, '') <> '' THEN substr(PRODUCT_HIERARCHY, 1, 10) END AS level2_code,
    CASE WHEN coalesce(PRODUCT_HIERARCHY, '') <> '' THEN PRODUCT_HIERARCHY END AS level3_code
  FROM m)
SELECT MATERIAL_ID, MATERIAL_TYPE, MATERIAL_DESC, level1_code, n1.description AS level1_desc,
       level2_code, n2.description AS level2_desc, level3_code, n3.description AS level3_desc
FROM c LEFT JOIN nd n1 ON n1.code = level1_code LEFT JOIN nd n2 ON n2.code = level2_code
       LEFT JOIN nd n3 ON n3.code = level3_code
