-- 18-character hierarchy nodes with their level codes and English-preferred descriptions.
WITH nd AS (
  SELECT trim(product_group_hierarchy, ' ') AS code,
    coalesce(min(trim(description, ' ')) FILTER (WHERE upper(trim(language, ' ')) = 'EN'),
             min(trim(description, ' '))) AS description
  FROM z_prodgrp WHERE coalesce(trim(product_group_hierarchy, ' '), '') <> '' GROUP BY 1),
leaves AS (SELECT code FROM nd WHERE length(code) = 18)
SELECT l.code AS level3_code, substr(l.code, 1, 10) AS level2_code, substr(l.code, 1, 5) AS level1_code,
  n1.description AS level1_desc, n2.description AS level2_desc, n3.description AS level3_desc
FROM leaves l LEFT JOIN nd n1 ON n1.code = substr(l.code, 1, 5) LEFT JOIN nd n2 ON n2.code = substr(l.code, 1, 10)
  LEFT JOIN nd n3 ON n3.code = l.code
