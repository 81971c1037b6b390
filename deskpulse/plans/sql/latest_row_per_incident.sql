SELECT data_year, incident_id, max(row_num) AS row_num FROM ingested GROUP BY data_year, incident_id
