SELECT data_year, severity, count(*) AS tickets FROM featured GROUP BY data_year, severity
