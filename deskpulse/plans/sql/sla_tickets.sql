-- Deduplicated, enriched tickets: the shared prefix of the SLA statements.
-- Holidays: cleaned hand-typed cells. Working hours: a day-by-day walk.
WITH
hol_cells AS (
  SELECT regexp_replace(holiday_year, '^\s+|\s+$', '', 'g') AS yt,
         regexp_replace(holiday_month, '^\s+|\s+$', '', 'g') AS mt,
         regexp_replace(holiday_day, '^\s+|\s+$', '', 'g') AS dt
  FROM holiday_cells
),
hol_parts AS (
  SELECT
    CASE WHEN regexp_full_match(yt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND CAST(yt AS DOUBLE) = floor(CAST(yt AS DOUBLE)) THEN CAST(CAST(yt AS DOUBLE) AS BIGINT) END AS y,
    coalesce(
      CASE lower(mt) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4
        WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9
        WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END,
      CASE WHEN regexp_full_match(mt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND CAST(mt AS DOUBLE) = floor(CAST(mt AS DOUBLE)) THEN CAST(CAST(mt AS DOUBLE) AS BIGINT) END) AS m,
    CASE WHEN regexp_full_match(dt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND CAST(dt AS DOUBLE) = floor(CAST(dt AS DOUBLE)) THEN CAST(CAST(dt AS DOUBLE) AS BIGINT) END AS d
  FROM hol_cells
),
hol AS (
  SELECT DISTINCT CAST(try_strptime(printf('%04d-%02d-%02d', y, m, d), '%Y-%m-%d') AS DATE) AS holiday
  FROM hol_parts
  WHERE y BETWEEN 1 AND 9999 AND m BETWEEN 1 AND 12 AND d BETWEEN 1 AND 31
    AND try_strptime(printf('%04d-%02d-%02d', y, m, d), '%Y-%m-%d') IS NOT NULL
),
ex AS (
  SELECT *, regexp_replace(reported_date, '^\s+|\s+$', '', 'g') AS rd,
         nullif(regexp_extract(sheet_name, '20[0-9]{2}'), '') AS sheet_year_txt
  FROM ticket_extract
),
parsed AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(rd, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(rd, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(rd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(rd, '%Y-%m-%d')
      WHEN regexp_full_match(rd, '[0-9]{1,2} [A-Za-z]{3} [0-9]{4}') THEN try_strptime(rd, '%d %b %Y')
      WHEN regexp_full_match(rd, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           AND CAST(rd AS DOUBLE) > 20000 AND CAST(rd AS DOUBLE) < 60000
        THEN TIMESTAMP '1899-12-30 00:00:00' + to_microseconds(CAST(round(CAST(rd AS DOUBLE) * 86400000000.0) AS BIGINT))
    END AS reported_at
  FROM ex
),
ing AS (
  SELECT *,
    CASE WHEN (SELECT count(*) FROM ex WHERE sheet_year_txt IS NOT NULL) > 0
         THEN CAST(sheet_year_txt AS INTEGER) ELSE CAST(year(reported_at) AS INTEGER) END AS data_year
  FROM parsed
),
ingested AS (
  SELECT * FROM ing
  WHERE CASE WHEN (SELECT count(*) FROM ex WHERE sheet_year_txt IS NOT NULL) > 0
             THEN sheet_year_txt IS NOT NULL ELSE data_year > 2000 END
),
flagged AS (
  SELECT *, coalesce(contains(lower(svt_title), 'resolution'), false) AS is_res FROM ingested
),
pref AS (
  SELECT f.* FROM flagged f
  JOIN (SELECT data_year, bool_or(is_res) AS has_res FROM flagged GROUP BY data_year) y USING (data_year)
  WHERE f.is_res OR NOT y.has_res
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY data_year, incident_id ORDER BY row_num DESC) AS rn FROM pref)
  WHERE rn = 1
),
ended AS (
  SELECT *, coalesce(actual_resolved_at, closed_at, target_completed_at, last_resolved_at) AS resolved_end,
         coalesce(actual_resolved_at, closed_at, target_completed_at, last_resolved_at,
                  TIMESTAMP '2026-01-05 00:00:00') AS end_at
  FROM latest
),
walked AS (
  SELECT e.data_year, e.incident_id,
    sum(CASE WHEN d IS NULL THEN 0 ELSE greatest(0,
          epoch_us(least(e.end_at, d + INTERVAL 1 DAY)) - epoch_us(greatest(e.reported_at, d + INTERVAL 9 HOUR))) END)
      / 3600000000.0 AS walked_hours
  FROM ended e
  LEFT JOIN (SELECT CAST(unnest(generate_series(DATE '1990-01-01', DATE '2100-01-01', INTERVAL 1 DAY)) AS TIMESTAMP) AS d) days
    ON e.reported_at IS NOT NULL AND e.end_at > e.reported_at
   AND days.d < e.end_at AND days.d + INTERVAL 1 DAY > e.reported_at
   AND isodow(days.d) <= 5 AND CAST(days.d AS DATE) NOT IN (SELECT holiday FROM hol)
  GROUP BY e.data_year, e.incident_id
),
tickets AS (
  SELECT e.*,
    CASE WHEN e.resolved_end IS NULL THEN 'Open' ELSE 'Closed' END AS ticket_status,
    coalesce(e.status IN ('Assigned', 'Pending', 'In Progress', 'Open', 'New'), false) AS status_open,
    CASE WHEN e.reported_at IS NULL THEN NULL WHEN e.end_at <= e.reported_at THEN 0.0 ELSE w.walked_hours END
      AS working_hours
  FROM ended e JOIN walked w ON e.data_year = w.data_year AND e.incident_id IS NOT DISTINCT FROM w.incident_id
),
graded AS (
  SELECT *,
    CASE WHEN working_hours IS NULL THEN '' WHEN working_hours <= 6 THEN 'S1' WHEN working_hours <= 12 THEN 'S2'
         WHEN working_hours <= 105 THEN 'S3' WHEN working_hours <= 210 THEN 'S4' ELSE 'S4+ (Breach)' END AS severity
  FROM tickets
),
sla AS (
  SELECT *,
    CASE WHEN working_hours IS NULL THEN NULL ELSE severity <> 'S4+ (Breach)' END AS sla_met,
    (epoch_us(end_at) - epoch_us(reported_at)) / 3600000000.0 AS calendar_hours,
    CASE WHEN reported_at IS NULL THEN NULL
         ELSE greatest(0.0, (epoch_us(TIMESTAMP '2026-01-05 00:00:00') - epoch_us(reported_at)) / 3600000000.0) END
      AS ticket_age_hours
  FROM graded
),
featured AS (
  SELECT *,
    CASE WHEN coalesce(sla_met, false) THEN 0 ELSE 1 END AS sla_breached,
    coalesce(calendar_hours,
             CASE WHEN actual_resolved_at IS NOT NULL AND actual_reported_at IS NOT NULL
                  THEN (epoch_us(actual_resolved_at) - epoch_us(actual_reported_at)) / 3600000000.0 END)
      AS resolution_hours,
    strftime(reported_at, '%Y-%m') AS report_month
  FROM sla
)
