SELECT data_year, incident_id, severity, sla_met FROM featured
