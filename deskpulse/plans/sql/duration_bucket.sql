SELECT data_year, incident_id,
  CASE WHEN working_hours IS NULL OR working_hours < 0 THEN NULL
       WHEN working_hours <= 4 THEN '<=4h' WHEN working_hours <= 8 THEN '4-8h' WHEN working_hours <= 12 THEN '8-12h'
       WHEN working_hours <= 24 THEN '12-24h' WHEN working_hours <= 48 THEN '24-48h'
       WHEN working_hours <= 72 THEN '48-72h' WHEN working_hours <= 105 THEN '72-105h'
       WHEN working_hours <= 140 THEN '105-140h' WHEN working_hours <= 210 THEN '140-210h'
       WHEN working_hours <= 99999 THEN '>210h' END AS duration_bucket
FROM featured
