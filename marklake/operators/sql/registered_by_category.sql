-- Published registrations per class description and registration decade.
SELECT CAST(floor(year(a.registration_date) / 10) * 10 AS BIGINT) AS period, n.nice_classification_description,
       count(*) AS count
FROM application_main a
JOIN cipo_classification c ON c.application_number = a.application_number
JOIN nice_classification_codes n ON n.nice_classification_code = c.nice_classification_code
WHERE a.registration_date IS NOT NULL AND a.wipo_status_code = 7 GROUP BY 1, 2
