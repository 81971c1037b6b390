, per_year AS (
  SELECT CAST(data_year AS VARCHAR) AS data_year, count(*) AS total,
         count(*) FILTER (WHERE ticket_status = 'Closed') AS closed,
         count(*) FILTER (WHERE ticket_status = 'Open') AS open,
         count(*) FILTER (WHERE sla_met) AS met,
         count(*) FILTER (WHERE NOT sla_met) AS breached
  FROM featured GROUP BY data_year
), both_rows AS (
  SELECT * FROM per_year
  UNION ALL
  SELECT 'TOTAL', sum(total), sum(closed), sum(open), sum(met), sum(breached) FROM per_year
)
SELECT data_year, CAST(total AS BIGINT) AS total, CAST(closed AS BIGINT) AS closed, CAST(open AS BIGINT) AS open,
       CAST(met AS BIGINT) AS met, CAST(breached AS BIGINT) AS breached,
       round_even(CASE WHEN total > 0 THEN 100.0 * breached / total ELSE 0 END, 1) AS breach_rate_pct
FROM both_rows
