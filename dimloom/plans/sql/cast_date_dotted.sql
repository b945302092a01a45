-- Profit center validity dates read from exactly dd.MM.yyyy naming a real day.
SELECT trim(profit_center_cd, ' ') AS PROFIT_CENTER_CD,
  CASE WHEN regexp_full_match(trim(valid_from, ' '), '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
       THEN try_strptime(trim(valid_from, ' '), '%d.%m.%Y')::DATE END AS VALID_FROM,
  CASE WHEN regexp_full_match(trim(valid_to, ' '), '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
       THEN try_strptime(trim(valid_to, ' '), '%d.%m.%Y')::DATE END AS VALID_TO
FROM z_prfcent
