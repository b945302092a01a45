-- Rows, nulls, blanks and distinct values of every delivered bronze column.
WITH d AS (SELECT id_date, date, year, month, day, fiscal_period, weekday FROM z_date),
c AS (SELECT distribution_channel_cd, distribution_channel_desc, distribution_channel_type FROM z_distch),
m AS (SELECT material_id, material_type, material_desc, material_group, base_uom, product_hierarchy, net_price,
             gross_weight, created_on, changed_on, deletion_flag, division FROM z_material),
p AS (SELECT profit_center_cd, controlling_area, profit_center_name, parent_profit_center, valid_from, valid_to,
             company_code, segment, person_responsible FROM z_prfcent),
g AS (SELECT product_group_hierarchy, hierarchy_level, description, language, changed_on FROM z_prodgrp),
pairs AS (
  SELECT 'z_date' AS table_name, column_name, value
  FROM d UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    id_date, date, year, month, day, fiscal_period, weekday))
  UNION ALL
  SELECT 'z_distch', column_name, value FROM c UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    distribution_channel_cd, distribution_channel_desc, distribution_channel_type))
  UNION ALL
  SELECT 'z_material', column_name, value FROM m UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    material_id, material_type, material_desc, material_group, base_uom, product_hierarchy, net_price,
    gross_weight, created_on, changed_on, deletion_flag, division))
  UNION ALL
  SELECT 'z_prfcent', column_name, value FROM p UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    profit_center_cd, controlling_area, profit_center_name, parent_profit_center, valid_from, valid_to,
    company_code, segment, person_responsible))
  UNION ALL
  SELECT 'z_prodgrp', column_name, value FROM g UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    product_group_hierarchy, hierarchy_level, description, language, changed_on)))
SELECT table_name, column_name, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS null_count,
  count(*) FILTER (WHERE trim(value, ' ') = '') AS blank_count, count(DISTINCT value) AS distinct_values
FROM pairs GROUP BY table_name, column_name
