-- Material IDs delivered several times and whether the deliveries disagree.
WITH v AS (
  SELECT trim(material_id, ' ') AS MATERIAL_ID, trim(material_type, ' ') AS t, trim(material_desc, ' ') AS d,
    trim(material_group, ' ') AS g, trim(base_uom, ' ') AS u, trim(product_hierarchy, ' ') AS h,
    trim(net_price, ' ') AS p, trim(gross_weight, ' ') AS w, trim(created_on, ' ') AS c,
    trim(changed_on, ' ') AS ch, trim(deletion_flag, ' ') AS f, trim(division, ' ') AS dv, _source_file
  FROM z_material
  WHERE coalesce(trim(material_id, ' '), '') <> '' AND coalesce(trim(material_type, ' '), '') <> ''),
versions AS (
  SELECT MATERIAL_ID, count(*) AS versions FROM (
    SELECT DISTINCT MATERIAL_ID, t, d, g, u, h, p, w, c, ch, f, dv FROM v) GROUP BY MATERIAL_ID)
SELECT MATERIAL_ID, count(*) AS rows, any_value(versions) AS versions, count(DISTINCT _source_file) AS files,
       any_value(versions) > 1 AS conflicting
FROM v JOIN versions USING (MATERIAL_ID)
GROUP BY MATERIAL_ID HAVING count(*) > 1
