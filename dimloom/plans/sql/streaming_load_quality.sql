-- Rows and share of bad rows per daily material load.
SELECT _load_date AS load_date, count(*) AS rows,
  count(*) FILTER (WHERE coalesce(trim(material_id, ' '), '') = '' OR coalesce(trim(material_type, ' '), '') = '')
    AS bad_rows,
  count(*) FILTER (WHERE coalesce(trim(material_id, ' '), '') = '' OR coalesce(trim(material_type, ' '), '') = '')
    / count(*) AS bad_share
FROM z_material GROUP BY _load_date
