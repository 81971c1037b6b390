, sheets AS (
  SELECT sheet_name,
    CASE WHEN regexp_full_match(regexp_replace(sheet_name, '^\s+|\s+$', '', 'g'), '20[0-9]{2}')
         THEN CAST(regexp_replace(sheet_name, '^\s+|\s+$', '', 'g') AS INTEGER)
         ELSE CAST(nullif(regexp_extract(sheet_name, '20[0-9]{2}'), '') AS INTEGER) END AS yr
  FROM (SELECT DISTINCT sheet_name FROM ticket_extract)
)
SELECT sheet_name, coalesce(yr, 0) AS year,
       yr IS NOT NULL OR NOT (SELECT bool_or(yr IS NOT NULL) FROM sheets) AS used
FROM sheets
