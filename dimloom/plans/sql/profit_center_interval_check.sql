-- Profit center intervals that are unreadable, reversed or overlapping another of the same center.
WITH r AS (
  SELECT trim(profit_center_cd, ' ') AS code, trim(valid_from, ' ') AS valid_from_text,
         trim(valid_to, ' ') AS valid_to_text
  FROM z_prfcent WHERE coalesce(trim(profit_center_cd, ' '), '') <> ''),
d AS (
  SELECT *,
    CASE WHEN regexp_full_match(valid_from_text, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
         THEN try_strptime(valid_from_text, '%d.%m.%Y')::DATE END AS f,
    CASE WHEN regexp_full_match(valid_to_text, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
         THEN try_strptime(valid_to_text, '%d.%m.%Y')::DATE END AS t
  FROM r),
good AS (SELECT DISTINCT code, f, t FROM d WHERE f IS NOT NULL AND t IS NOT NULL AND t >= f)
SELECT code AS PROFIT_CENTER_CD, valid_from_text, valid_to_text,
  CASE WHEN f IS NULL OR t IS NULL THEN 'unparseable'
       WHEN t < f THEN 'reversed'
       WHEN EXISTS (SELECT 1 FROM good g WHERE g.code = d.code AND (g.f <> d.f OR g.t <> d.t)
                    AND g.f <= d.t AND d.f <= g.t) THEN 'overlap' END AS issue
FROM d
WHERE f IS NULL OR t IS NULL OR t < f
   OR EXISTS (SELECT 1 FROM good g WHERE g.code = d.code AND (g.f <> d.f OR g.t <> d.t)
              AND g.f <= d.t AND d.f <= g.t)
