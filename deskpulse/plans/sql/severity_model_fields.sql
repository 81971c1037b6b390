, modelled AS (
  SELECT *, CASE
      WHEN starts_with(upper(trim(severity)), 'S4') AND (contains(upper(trim(severity)), 'BREACH') OR contains(trim(severity), '+')) THEN 'S4'
      WHEN trim(severity) IN ('S1', 'S2', 'S3', 'S4') THEN trim(severity) ELSE 'S4' END AS severity_model
  FROM featured
)
SELECT data_year, incident_id, severity_model, CAST(substr(severity_model, 2, 1) AS INTEGER) AS severity_num,
       CASE severity_model WHEN 'S1' THEN 6.0 WHEN 'S2' THEN 12.0 WHEN 'S3' THEN 105.0 ELSE 210.0 END AS sla_target_hours,
       sla_breached
FROM modelled
