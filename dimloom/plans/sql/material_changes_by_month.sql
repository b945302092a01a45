-- Distinct materials and rows changed per month and upper-cased material type.
WITH v AS (
  SELECT trim(material_id, ' ') AS MATERIAL_ID, upper(trim(material_type, ' ')) AS material_type,
    CASE WHEN regexp_full_match(trim(changed_on, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(trim(changed_on, ' '), '%Y-%m-%d')::DATE END AS CHANGED_DATE
  FROM z_material
  WHERE coalesce(trim(material_id, ' '), '') <> '' AND coalesce(trim(material_type, ' '), '') <> '')
SELECT date_trunc('month', CHANGED_DATE)::DATE AS month, material_type, count(DISTINCT MATERIAL_ID) AS materials,
       count(*) AS rows
FROM v WHERE CHANGED_DATE IS NOT NULL GROUP BY ALL
