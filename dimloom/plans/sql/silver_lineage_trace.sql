-- File and load of each silver material's surviving row.
WITH prepared AS (
  SELECT trim(material_id, ' ') AS MATERIAL_ID, trim(material_type, ' ') AS MATERIAL_TYPE,
    trim(material_desc, ' ') AS MATERIAL_DESC, trim(material_group, ' ') AS MATERIAL_GROUP,
    trim(base_uom, ' ') AS BASE_UOM, trim(product_hierarchy, ' ') AS PRODUCT_HIERARCHY,
    trim(net_price, ' ') AS NET_PRICE, trim(gross_weight, ' ') AS GROSS_WEIGHT,
    trim(created_on, ' ') AS CREATED_ON, trim(changed_on, ' ') AS CHANGED_ON,
    trim(deletion_flag, ' ') AS DELETION_FLAG, trim(division, ' ') AS DIVISION,
    _source_file, _load_date, _ingestion_time, _pipeline_run_id
  FROM z_material),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY MATERIAL_ID ORDER BY _source_file,
    MATERIAL_TYPE NULLS FIRST, MATERIAL_DESC NULLS FIRST, MATERIAL_GROUP NULLS FIRST, BASE_UOM NULLS FIRST,
    PRODUCT_HIERARCHY NULLS FIRST, NET_PRICE NULLS FIRST, GROSS_WEIGHT NULLS FIRST, CREATED_ON NULLS FIRST,
    CHANGED_ON NULLS FIRST, DELETION_FLAG NULLS FIRST, DIVISION NULLS FIRST,
    _load_date NULLS FIRST, _ingestion_time NULLS FIRST) AS rn
  FROM prepared
  WHERE coalesce(MATERIAL_ID, '') <> '' AND coalesce(MATERIAL_TYPE, '') <> '')
SELECT MATERIAL_ID, _source_file AS source_file, _load_date AS load_date, _ingestion_time AS ingestion_time,
       _pipeline_run_id AS run_id
FROM ranked WHERE rn = 1
