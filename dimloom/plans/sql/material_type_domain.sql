-- Delivered material type values and whether they normalize to a known type.
SELECT type_value, count(*) AS rows,
  CASE WHEN coalesce(type_value, '') <> '' THEN upper(type_value) END AS normalized,
  coalesce(CASE WHEN coalesce(type_value, '') <> '' THEN upper(type_value) END
           IN ('FERT', 'HALB', 'ROH', 'HAWA', 'VERP', 'DIEN', 'ERSA'), false) AS known
FROM (SELECT trim(material_type, ' ') AS type_value FROM z_material)
GROUP BY type_value
