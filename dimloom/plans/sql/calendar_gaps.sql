-- Days between the first and last silver calendar date that no silver row has.
WITH s AS (
WITH p AS (
  SELECT trim(id_date, ' ') AS ID_DATE,
    CASE WHEN regexp_full_match(trim(date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(trim(date, ' '), '%Y-%m-%d')::DATE END AS DATE,
    CASE WHEN regexp_full_match(trim(year, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(year, ' ') AS INTEGER) END AS YEAR,
    CASE WHEN regexp_full_match(trim(month, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(month, ' ') AS INTEGER) END AS MONTH,
    CASE WHEN regexp_full_match(trim(day, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(day, ' ') AS INTEGER) END AS DAY,
    trim(fiscal_period, ' ') AS FISCAL_PERIOD, trim(weekday, ' ') AS WEEKDAY, _source_file
  FROM z_date)
SELECT ID_DATE, DATE, YEAR, MONTH, DAY, FISCAL_PERIOD, WEEKDAY FROM p
WHERE coalesce(ID_DATE, '') <> '' AND DATE IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ID_DATE ORDER BY _source_file, DATE NULLS FIRST, YEAR NULLS FIRST,
  MONTH NULLS FIRST, DAY NULLS FIRST, FISCAL_PERIOD NULLS FIRST, WEEKDAY NULLS FIRST) = 1),
b AS (SELECT min(DATE) AS lo, max(DATE) AS hi FROM s)
SELECT d::DATE AS missing_date
FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)
WHERE b.lo IS NOT NULL AND d::DATE NOT IN (SELECT DATE FROM s)
