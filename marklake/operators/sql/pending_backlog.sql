-- Applications in examination stages by filing year and WIPO status.
SELECT CAST(year(a.filing_date) AS BIGINT) AS year, a.wipo_status_code, w.wipo_status_description, count(*) AS count
FROM application_main a LEFT JOIN wipo_status_codes w ON w.wipo_status_code = a.wipo_status_code
WHERE a.wipo_status_code IN (1, 2, 3, 4, 5, 6, 10, 11) GROUP BY 1, 2, 3
