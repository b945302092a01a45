-- Ancestor-descendant pairs of the product hierarchy by code prefix.
WITH n AS (
  SELECT DISTINCT trim(product_group_hierarchy, ' ') AS code FROM z_prodgrp
  WHERE length(trim(product_group_hierarchy, ' ')) IN (5, 10, 18))
SELECT a.code AS ancestor_code, d.code AS descendant_code,
  CASE WHEN length(a.code) = 5 AND length(d.code) = 18 THEN 2 ELSE 1 END AS distance
FROM n a JOIN n d ON length(a.code) < length(d.code) AND starts_with(d.code, a.code)
