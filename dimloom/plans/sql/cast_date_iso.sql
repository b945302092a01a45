-- Calendar date text read as exactly yyyy-MM-dd naming a real day.
SELECT trim(id_date, ' ') AS ID_DATE,
  CASE WHEN regexp_full_match(trim(date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN try_strptime(trim(date, ' '), '%Y-%m-%d')::DATE END AS DATE
FROM z_date
