, named AS (
  SELECT file_name,
    regexp_extract(file_name, '(?i)^incident raw data - ([0-9]{1,2}) ([a-z]+) ([0-9]{4})\.xlsx$', 1) AS d,
    lower(regexp_extract(file_name, '(?i)^incident raw data - ([0-9]{1,2}) ([a-z]+) ([0-9]{4})\.xlsx$', 2)) AS mon,
    regexp_extract(file_name, '(?i)^incident raw data - ([0-9]{1,2}) ([a-z]+) ([0-9]{4})\.xlsx$', 3) AS y
  FROM extract_files
), months AS (
  SELECT *, CASE
      WHEN mon IN ('january', 'jan') THEN 1 WHEN mon IN ('february', 'feb') THEN 2 WHEN mon IN ('march', 'mar') THEN 3
      WHEN mon IN ('april', 'apr') THEN 4 WHEN mon = 'may' THEN 5 WHEN mon IN ('june', 'jun') THEN 6
      WHEN mon IN ('july', 'jul') THEN 7 WHEN mon IN ('august', 'aug') THEN 8 WHEN mon IN ('september', 'sep') THEN 9
      WHEN mon IN ('october', 'oct') THEN 10 WHEN mon IN ('november', 'nov') THEN 11 WHEN mon IN ('december', 'dec') THEN 12
    END AS m
  FROM named WHERE d <> ''
), dated AS (
  SELECT file_name, CAST(try_strptime(printf('%s-%02d-%02d', y, m, CAST(d AS INTEGER)), '%Y-%m-%d') AS DATE) AS snapshot_date
  FROM months WHERE m IS NOT NULL
)
SELECT file_name, snapshot_date FROM dated WHERE snapshot_date IS NOT NULL
ORDER BY snapshot_date DESC, file_name DESC LIMIT 1
