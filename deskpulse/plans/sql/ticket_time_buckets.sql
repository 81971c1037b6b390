SELECT data_year, incident_id,
  CASE WHEN reported_at IS NULL THEN '' WHEN isodow(reported_at) >= 6 THEN 'Weekend'
       WHEN hour(reported_at) >= 9 THEN 'Business Hours' ELSE 'After Hours' END AS start_bucket,
  CASE WHEN resolved_end IS NULL THEN '' WHEN isodow(resolved_end) >= 6 THEN 'Weekend'
       WHEN hour(resolved_end) >= 9 THEN 'Business Hours' ELSE 'After Hours' END AS resolved_bucket,
  CASE WHEN reported_at IS NULL THEN '' ELSE printf('%02d:00-%02d:00', hour(reported_at), (hour(reported_at) + 1) % 24) END
    AS start_hour_bucket,
  CASE WHEN resolved_end IS NULL THEN '' ELSE printf('%02d:00-%02d:00', hour(resolved_end), (hour(resolved_end) + 1) % 24) END
    AS resolved_hour_bucket,
  dayname(reported_at) AS start_day, dayname(resolved_end) AS resolved_day, report_month AS month
FROM featured
