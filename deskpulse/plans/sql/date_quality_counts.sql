SELECT data_year,
       count(*) FILTER (WHERE reported_at > TIMESTAMP '2026-01-05 00:00:00') AS future_reported,
       count(*) FILTER (WHERE reported_at IS NOT NULL AND resolved_end IS NOT NULL AND resolved_end < reported_at)
         AS end_before_start
FROM featured GROUP BY data_year
