-- Calendar year, month and day text cast to int when a sign and digits.
SELECT trim(id_date, ' ') AS ID_DATE,
  CASE WHEN regexp_full_match(trim(year, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(year, ' ') AS INTEGER) END AS YEAR,
  CASE WHEN regexp_full_match(trim(month, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(month, ' ') AS INTEGER) END AS MONTH,
  CASE WHEN regexp_full_match(trim(day, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(day, ' ') AS INTEGER) END AS DAY
FROM z_date
