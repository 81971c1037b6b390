SELECT data_year, incident_id, CASE WHEN reported_at IS NULL THEN NULL ELSE calendar_hours END AS calendar_hours,
       ticket_age_hours
FROM featured
