-- Prepared material rows missing an ID or a type, with the failing columns.
SELECT trim(material_id, ' ') AS MATERIAL_ID, trim(material_type, ' ') AS MATERIAL_TYPE,
  trim(material_desc, ' ') AS MATERIAL_DESC, trim(material_group, ' ') AS MATERIAL_GROUP,
  trim(base_uom, ' ') AS BASE_UOM, trim(product_hierarchy, ' ') AS PRODUCT_HIERARCHY,
  trim(net_price, ' ') AS NET_PRICE, trim(gross_weight, ' ') AS GROSS_WEIGHT, trim(created_on, ' ') AS CREATED_ON,
  trim(changed_on, ' ') AS CHANGED_ON, trim(deletion_flag, ' ') AS DELETION_FLAG, trim(division, ' ') AS DIVISION,
  _ingestion_time, _load_date, _pipeline_run_id, _source_file, _source_folder, _delimiter_used,
  concat_ws(',', CASE WHEN coalesce(trim(material_id, ' '), '') = '' THEN 'MATERIAL_ID' END,
                 CASE WHEN coalesce(trim(material_type, ' '), '') = '' THEN 'MATERIAL_TYPE' END) AS _missing_required_cols
FROM z_material
WHERE coalesce(trim(material_id, ' '), '') = '' OR coalesce(trim(material_type, ' '), '') = ''
