, base AS (
  SELECT *, coalesce(hour(reported_at), 9) AS hour_reported, coalesce(isodow(reported_at) - 1, 0) AS day_of_week,
         coalesce(month(reported_at), 1) AS month_num, coalesce(quarter(reported_at), 1) AS quarter,
         CASE WHEN reported_at IS NULL THEN '' WHEN isodow(reported_at) >= 6 THEN 'Weekend'
              WHEN hour(reported_at) >= 9 THEN 'Business Hours' ELSE 'After Hours' END AS start_bucket
  FROM featured
)
SELECT data_year, incident_id, resolution_hours, hour_reported, day_of_week,
       CAST(day_of_week = 0 AS INTEGER) AS is_monday, CAST(day_of_week = 4 AS INTEGER) AS is_friday,
       CAST(day_of_week >= 5 AS INTEGER) AS is_weekend,
       CAST(start_bucket = 'After Hours' OR hour_reported < 9 AS INTEGER) AS is_after_hours,
       month_num, quarter, CAST(month_num IN (3, 6, 9, 12) AS INTEGER) AS is_qtr_end
FROM base
