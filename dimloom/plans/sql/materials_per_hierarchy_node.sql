-- Silver material counts per hierarchy node and level, plus a level-0 total.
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
WHERE rn = 1)
SELECT 1 AS level, substr(PRODUCT_HIERARCHY, 1, 5) AS node_code, count(*) AS materials
FROM m WHERE length(PRODUCT_HIERARCHY) = 18 GROUP BY 2
UNION ALL
SELECT 2, substr(PRODUCT_HIERARCHY, 1, 10), count(*) FROM m WHERE length(PRODUCT_HIERARCHY) = 18 GROUP BY 2
UNION ALL
SELECT 3, PRODUCT_HIERARCHY, count(*) FROM m WHERE length(PRODUCT_HIERARCHY) = 18 GROUP BY 2
UNION ALL
SELECT 0, NULL, count(*) FROM m
