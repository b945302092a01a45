-- Material IDs differing only in leading zeros or letter case.
WITH ids AS (
  SELECT trim(material_id, ' ') AS id FROM z_material WHERE coalesce(trim(material_id, ' '), '') <> ''),
n AS (
  SELECT id, CASE WHEN regexp_replace(upper(id), '^0+', '') = '' THEN '0'
                  ELSE regexp_replace(upper(id), '^0+', '') END AS normalized_id
  FROM ids)
SELECT normalized_id, list_sort(list_distinct(list(id))) AS variants, count(*) AS rows
FROM n GROUP BY normalized_id HAVING count(DISTINCT id) > 1
