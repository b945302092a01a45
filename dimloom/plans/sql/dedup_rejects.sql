-- Valid material rows that are not their ID's survivor, with lineage.
WITH p AS (
SELECT trim(material_id, ' ') AS MATERIAL_ID, trim(material_type, ' ') AS MATERIAL_TYPE,
    trim(material_desc, ' ') AS MATERIAL_DESC, trim(material_group, ' ') AS MATERIAL_GROUP,
    trim(base_uom, ' ') AS BASE_UOM, trim(product_hierarchy, ' ') AS PRODUCT_HIERARCHY,
    trim(net_price, ' ') AS NET_PRICE, trim(gross_weight, ' ') AS GROSS_WEIGHT, trim(created_on, ' ') AS CREATED_ON,
    trim(changed_on, ' ') AS CHANGED_ON, trim(deletion_flag, ' ') AS DELETION_FLAG, trim(division, ' ') AS DIVISION,
    _ingestion_time, _load_date, _pipeline_run_id, _source_file, _source_folder, _delimiter_used
  FROM z_material
  WHERE coalesce(trim(material_id, ' '), '') <> '' AND coalesce(trim(material_type, ' '), '') <> ''),
r AS (
  SELECT *, row_number() OVER (PARTITION BY MATERIAL_ID ORDER BY _source_file, MATERIAL_TYPE NULLS FIRST,
    MATERIAL_DESC NULLS FIRST, MATERIAL_GROUP NULLS FIRST, BASE_UOM NULLS FIRST, PRODUCT_HIERARCHY NULLS FIRST,
    NET_PRICE NULLS FIRST, GROSS_WEIGHT NULLS FIRST, CREATED_ON NULLS FIRST, CHANGED_ON NULLS FIRST,
    DELETION_FLAG NULLS FIRST, DIVISION NULLS FIRST, _load_date, _ingestion_time) AS rn
  FROM p)
SELECT * EXCLUDE (rn) FROM r WHERE rn > 1
