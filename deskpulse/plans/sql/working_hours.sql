SELECT data_year, incident_id, working_hours FROM featured
