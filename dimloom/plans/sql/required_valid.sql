-- Prepared material rows whose ID and type are both present.
SELECT trim(material_id, ' ') AS MATERIAL_ID, trim(material_type, ' ') AS MATERIAL_TYPE,
  trim(material_desc, ' ') AS MATERIAL_DESC, trim(material_group, ' ') AS MATERIAL_GROUP,
  trim(base_uom, ' ') AS BASE_UOM, trim(product_hierarchy, ' ') AS PRODUCT_HIERARCHY,
  trim(net_price, ' ') AS NET_PRICE, trim(gross_weight, ' ') AS GROSS_WEIGHT, trim(created_on, ' ') AS CREATED_ON,
  trim(changed_on, ' ') AS CHANGED_ON, trim(deletion_flag, ' ') AS DELETION_FLAG, trim(division, ' ') AS DIVISION,
  _ingestion_time, _load_date, _pipeline_run_id, _source_file, _source_folder, _delimiter_used
FROM z_material
WHERE coalesce(trim(material_id, ' '), '') <> '' AND coalesce(trim(material_type, ' '), '') <> ''
