-- Bronze material under standardized column names.
SELECT material_id AS MATERIAL_ID, material_type AS MATERIAL_TYPE, material_desc AS MATERIAL_DESC,
  material_group AS MATERIAL_GROUP, base_uom AS BASE_UOM, product_hierarchy AS PRODUCT_HIERARCHY,
  net_price AS NET_PRICE, gross_weight AS GROSS_WEIGHT, created_on AS CREATED_ON, changed_on AS CHANGED_ON,
  deletion_flag AS DELETION_FLAG, division AS DIVISION,
  _ingestion_time, _load_date, _pipeline_run_id, _source_file, _source_folder, _delimiter_used
FROM z_material
