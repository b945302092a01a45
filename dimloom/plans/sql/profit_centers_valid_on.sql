-- The profit center interval valid on 2025-01-01.
WITH t AS (
  SELECT trim(profit_center_cd, ' ') AS PROFIT_CENTER_CD, trim(controlling_area, ' ') AS CONTROLLING_AREA,
    trim(profit_center_name, ' ') AS PROFIT_CENTER_NAME, trim(parent_profit_center, ' ') AS PARENT_PROFIT_CENTER,
    trim(valid_from, ' ') AS vf, trim(valid_to, ' ') AS vt, trim(company_code, ' ') AS COMPANY_CODE,
    trim(segment, ' ') AS SEGMENT, trim(person_responsible, ' ') AS PERSON_RESPONSIBLE, _source_file
  FROM z_prfcent WHERE coalesce(trim(profit_center_cd, ' '), '') <> ''),
d AS (
  SELECT *,
    CASE WHEN regexp_full_match(vf, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN try_strptime(vf, '%d.%m.%Y')::DATE END AS f,
    CASE WHEN regexp_full_match(vt, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN try_strptime(vt, '%d.%m.%Y')::DATE END AS t
  FROM t)
SELECT PROFIT_CENTER_CD, PROFIT_CENTER_NAME, PARENT_PROFIT_CENTER, f AS VALID_FROM, t AS VALID_TO
FROM d WHERE f <= DATE '2025-01-01' AND DATE '2025-01-01' <= t
QUALIFY row_number() OVER (PARTITION BY PROFIT_CENTER_CD ORDER BY f DESC, _source_file NULLS FIRST,
  CONTROLLING_AREA NULLS FIRST, PROFIT_CENTER_NAME NULLS FIRST, PARENT_PROFIT_CENTER NULLS FIRST, vf NULLS FIRST,
  vt NULLS FIRST, COMPANY_CODE NULLS FIRST, SEGMENT NULLS FIRST, PERSON_RESPONSIBLE NULLS FIRST) = 1
