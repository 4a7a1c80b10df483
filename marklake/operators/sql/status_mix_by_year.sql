-- Applications by filing year and WIPO status description.
SELECT CAST(year(a.filing_date) AS BIGINT) AS year, w.wipo_status_description, count(*) AS count
FROM application_main a LEFT JOIN wipo_status_codes w ON w.wipo_status_code = a.wipo_status_code
WHERE a.filing_date IS NOT NULL GROUP BY 1, 2
