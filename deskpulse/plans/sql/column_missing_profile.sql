, counts AS (
  SELECT 'reported_at' AS column_name, 1 AS ord, count(*) AS total, count(*) FILTER (WHERE reported_at IS NULL) AS missing FROM featured
  UNION ALL SELECT 'severity', 2, count(*), count(*) FILTER (WHERE severity IS NULL) FROM featured
  UNION ALL SELECT 'summary', 3, count(*), count(*) FILTER (WHERE summary IS NULL) FROM featured
  UNION ALL SELECT 'team', 4, count(*), count(*) FILTER (WHERE team IS NULL) FROM featured
  UNION ALL SELECT 'resolution_note', 5, count(*), count(*) FILTER (WHERE resolution_note IS NULL) FROM featured
  UNION ALL SELECT 'product_t2', 6, count(*), count(*) FILTER (WHERE product_t2 IS NULL) FROM featured
  UNION ALL SELECT 'product_t3', 7, count(*), count(*) FILTER (WHERE product_t3 IS NULL) FROM featured
)
SELECT column_name, total, missing,
       round_even(CASE WHEN total > 0 THEN 100.0 * missing / total ELSE 0 END, 1) AS missing_pct,
       round_even(100.0 - round_even(CASE WHEN total > 0 THEN 100.0 * missing / total ELSE 0 END, 1), 1) AS populated_pct
FROM counts
