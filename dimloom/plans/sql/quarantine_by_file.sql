-- Per table and source file: rows kept, rejected as bad and as duplicates.
WITH d AS (
  SELECT 'z_material' AS table_name, _source_file, trim(material_id, ' ') AS k,
    coalesce(trim(material_id, ' '), '') <> '' AND coalesce(trim(material_type, ' '), '') <> '' AS ok,
    row_number() OVER (PARTITION BY trim(material_id, ' '),
      coalesce(trim(material_id, ' '), '') <> '' AND coalesce(trim(material_type, ' '), '') <> ''
      ORDER BY _source_file, trim(material_type, ' ') NULLS FIRST, trim(material_desc, ' ') NULLS FIRST,
      trim(material_group, ' ') NULLS FIRST, trim(base_uom, ' ') NULLS FIRST, trim(product_hierarchy, ' ') NULLS FIRST,
      trim(net_price, ' ') NULLS FIRST, trim(gross_weight, ' ') NULLS FIRST, trim(created_on, ' ') NULLS FIRST,
      trim(changed_on, ' ') NULLS FIRST, trim(deletion_flag, ' ') NULLS FIRST, trim(division, ' ') NULLS FIRST) AS rn
  FROM z_material
  UNION ALL
  SELECT 'z_distch', _source_file, trim(distribution_channel_cd, ' '),
    coalesce(trim(distribution_channel_cd, ' '), '') <> '' AND coalesce(trim(distribution_channel_desc, ' '), '') <> ''
      AND coalesce(trim(distribution_channel_type, ' '), '') <> '',
    row_number() OVER (PARTITION BY trim(distribution_channel_cd, ' '),
      coalesce(trim(distribution_channel_cd, ' '), '') <> '' AND coalesce(trim(distribution_channel_desc, ' '), '') <> ''
      AND coalesce(trim(distribution_channel_type, ' '), '') <> ''
      ORDER BY _source_file, trim(distribution_channel_desc, ' ') NULLS FIRST,
      trim(distribution_channel_type, ' ') NULLS FIRST)
  FROM z_distch
  UNION ALL
  SELECT 'z_prfcent', _source_file, trim(profit_center_cd, ' '), coalesce(trim(profit_center_cd, ' '), '') <> '',
    row_number() OVER (PARTITION BY trim(profit_center_cd, ' '), coalesce(trim(profit_center_cd, ' '), '') <> ''
      ORDER BY _source_file, trim(controlling_area, ' ') NULLS FIRST, trim(profit_center_name, ' ') NULLS FIRST,
      trim(parent_profit_center, ' ') NULLS FIRST, trim(valid_from, ' ') NULLS FIRST, trim(valid_to, ' ') NULLS FIRST,
      trim(company_code, ' ') NULLS FIRST, trim(segment, ' ') NULLS FIRST, trim(person_responsible, ' ') NULLS FIRST)
  FROM z_prfcent
  UNION ALL
  SELECT 'z_prodgrp', _source_file, trim(product_group_hierarchy, ' '), coalesce(trim(product_group_hierarchy, ' '), '') <> '',
    row_number() OVER (PARTITION BY trim(product_group_hierarchy, ' '), coalesce(trim(product_group_hierarchy, ' '), '') <> ''
      ORDER BY _source_file, trim(hierarchy_level, ' ') NULLS FIRST, trim(description, ' ') NULLS FIRST,
      trim(language, ' ') NULLS FIRST, trim(changed_on, ' ') NULLS FIRST)
  FROM z_prodgrp
  UNION ALL
  SELECT 'z_date', _source_file, ID_DATE, ok,
    row_number() OVER (PARTITION BY ID_DATE, ok ORDER BY _source_file, DATE NULLS FIRST, YEAR NULLS FIRST,
      MONTH NULLS FIRST, DAY NULLS FIRST, FISCAL_PERIOD NULLS FIRST, WEEKDAY NULLS FIRST)
  FROM (
    SELECT _source_file, trim(id_date, ' ') AS ID_DATE, d AS DATE,
      coalesce(trim(id_date, ' '), '') <> '' AND d IS NOT NULL AS ok,
      CASE WHEN regexp_full_match(trim(year, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(year, ' ') AS INTEGER) END AS YEAR,
      CASE WHEN regexp_full_match(trim(month, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(month, ' ') AS INTEGER) END AS MONTH,
      CASE WHEN regexp_full_match(trim(day, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(day, ' ') AS INTEGER) END AS DAY,
      trim(fiscal_period, ' ') AS FISCAL_PERIOD, trim(weekday, ' ') AS WEEKDAY
    FROM (SELECT *, CASE WHEN regexp_full_match(trim(date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                         THEN try_strptime(trim(date, ' '), '%Y-%m-%d')::DATE END AS d FROM z_date)))
SELECT table_name, _source_file AS source_file, count(*) AS bronze_rows,
  count(*) FILTER (WHERE ok AND rn = 1) AS kept_rows, count(*) FILTER (WHERE NOT ok) AS bad_rows,
  count(*) FILTER (WHERE ok AND rn > 1) AS duplicate_rows
FROM d GROUP BY table_name, _source_file
