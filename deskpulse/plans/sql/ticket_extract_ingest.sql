SELECT incident_id, row_num, sheet_name, reported_at, data_year,
       reported_date IS NOT NULL AND rd <> '' AND reported_at IS NULL AS reported_unreadable
FROM ingested
