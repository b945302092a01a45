-- Silver materials whose product hierarchy code is in no product hierarchy row.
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
known AS (
  SELECT DISTINCT trim(product_group_hierarchy, ' ') AS code FROM z_prodgrp
  WHERE coalesce(trim(product_group_hierarchy, ' '), '') <> '')
SELECT MATERIAL_ID, PRODUCT_HIERARCHY FROM m
WHERE coalesce(PRODUCT_HIERARCHY, '') <> '' AND PRODUCT_HIERARCHY NOT IN (SELECT code FROM known)
