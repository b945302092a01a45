-- Price format classes of delivered material prices.
WITH v AS (SELECT trim(net_price, ' ') AS v FROM z_material),
c AS (
  SELECT v, CASE
    WHEN v IS NULL THEN 'missing'
    WHEN v = '' THEN 'blank'
    WHEN regexp_full_match(v, '[0-9]{1,10}(\.[0-9]{1,2})?') THEN 'plain'
    WHEN regexp_full_match(v, '-[0-9]{1,10}(\.[0-9]{1,2})?') THEN 'negative'
    WHEN regexp_full_match(v, '[0-9]{11,}(\.[0-9]*)?') THEN 'overflow'
    WHEN regexp_full_match(v, '[0-9]+\.[0-9]{3,}') THEN 'excess_scale'
    WHEN regexp_full_match(v, '[0-9]+,[0-9]{1,2}') THEN 'decimal_comma'
    WHEN regexp_full_match(v, '[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?') THEN 'thousands'
    ELSE 'other' END AS price_class
  FROM v)
SELECT price_class, count(*) AS rows, min(v) AS example FROM c GROUP BY price_class
