-- Material rows failing the required-column check, with their origin.
SELECT trim(material_id, ' ') AS MATERIAL_ID, trim(material_type, ' ') AS MATERIAL_TYPE,
  concat_ws(',', CASE WHEN coalesce(trim(material_id, ' '), '') = '' THEN 'MATERIAL_ID' END,
                 CASE WHEN coalesce(trim(material_type, ' '), '') = '' THEN 'MATERIAL_TYPE' END) AS missing_required_cols,
  _source_file AS source_file, _load_date AS load_date
FROM z_material
WHERE coalesce(trim(material_id, ' '), '') = '' OR coalesce(trim(material_type, ' '), '') = ''
