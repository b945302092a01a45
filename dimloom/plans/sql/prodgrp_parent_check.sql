-- Product hierarchy codes with shape issues.
WITH r AS (
  SELECT trim(product_group_hierarchy, ' ') AS code, trim(hierarchy_level, ' ') AS level FROM z_prodgrp
  WHERE coalesce(trim(product_group_hierarchy, ' '), '') <> ''),
c AS (
  SELECT code, bool_or(coalesce(level, '') <> CASE length(code) WHEN 5 THEN '1' WHEN 10 THEN '2' ELSE '3' END)
         AS mismatch
  FROM r GROUP BY code)
SELECT code, 'bad_length' AS issue FROM c WHERE length(code) NOT IN (5, 10, 18)
UNION ALL
SELECT code, 'level_mismatch' FROM c WHERE length(code) IN (5, 10, 18) AND mismatch
UNION ALL
SELECT code, 'missing_parent' FROM c
WHERE (length(code) = 10 AND substr(code, 1, 5) NOT IN (SELECT code FROM c))
   OR (length(code) = 18 AND substr(code, 1, 10) NOT IN (SELECT code FROM c))
