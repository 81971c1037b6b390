SELECT DISTINCT row_num, data_year, incident_id, svt_title FROM pref
