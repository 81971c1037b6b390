, modes AS (
  SELECT row_num,
    CASE
      WHEN regexp_full_match(rd, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(rd, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(rd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(rd, '%Y-%m-%d')
      WHEN regexp_full_match(rd, '[0-9]{1,2} [A-Za-z]{3} [0-9]{4}') THEN try_strptime(rd, '%d %b %Y')
    END AS text_at,
    CASE WHEN regexp_full_match(rd, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND CAST(rd AS DOUBLE) >= 1 AND CAST(rd AS DOUBLE) <= 80000
         THEN TIMESTAMP '1899-12-30 00:00:00' + to_microseconds(CAST(round(CAST(rd AS DOUBLE) * 86400000000.0) AS BIGINT))
    END AS serial_at
  FROM ex
), choice AS (
  SELECT count(serial_at) > count(text_at) AS use_serial FROM modes
)
SELECT DISTINCT row_num,
  CASE WHEN (SELECT use_serial FROM choice) THEN serial_at ELSE text_at END AS reported_at,
  CASE WHEN (SELECT use_serial FROM choice) THEN 'serial' ELSE 'text' END AS mode
FROM modes
