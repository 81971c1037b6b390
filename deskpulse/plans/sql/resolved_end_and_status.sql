SELECT data_year, incident_id, resolved_end, ticket_status, status_open FROM featured
