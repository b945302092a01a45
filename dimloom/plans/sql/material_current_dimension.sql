-- The current material table: latest versions whose winner is not flagged for deletion.
WITH v AS (
  SELECT trim(material_id, ' ') AS MATERIAL_ID, trim(material_type, ' ') AS MATERIAL_TYPE,
    trim(material_desc, ' ') AS MATERIAL_DESC, trim(material_group, ' ') AS MATERIAL_GROUP,
    trim(base_uom, ' ') AS BASE_UOM, trim(product_hierarchy, ' ') AS PRODUCT_HIERARCHY,
    trim(net_price, ' ') AS NET_PRICE, trim(gross_weight, ' ') AS GROSS_WEIGHT,
    trim(created_on, ' ') AS CREATED_ON, trim(changed_on, ' ') AS CHANGED_ON,
    trim(deletion_flag, ' ') AS DELETION_FLAG, trim(division, ' ') AS DIVISION,
    CASE WHEN regexp_full_match(trim(changed_on, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(trim(changed_on, ' '), '%Y-%m-%d')::DATE END AS CHANGED_DATE,
    _load_date, _source_file
  FROM z_material
  WHERE coalesce(trim(material_id, ' '), '') <> '' AND coalesce(trim(material_type, ' '), '') <> '')
SELECT * EXCLUDE (_load_date, _source_file) FROM (
SELECT * FROM v
QUALIFY row_number() OVER (PARTITION BY MATERIAL_ID ORDER BY CHANGED_DATE DESC NULLS LAST, _load_date DESC,
  _source_file DESC, MATERIAL_TYPE NULLS FIRST, MATERIAL_DESC NULLS FIRST, MATERIAL_GROUP NULLS FIRST,
  BASE_UOM NULLS FIRST, PRODUCT_HIERARCHY NULLS FIRST, NET_PRICE NULLS FIRST, GROSS_WEIGHT NULLS FIRST,
  CREATED_ON NULLS FIRST, CHANGED_ON NULLS FIRST, DELETION_FLAG NULLS FIRST, DIVISION NULLS FIRST) = 1
) WHERE coalesce(DELETION_FLAG, '') <> 'X'
