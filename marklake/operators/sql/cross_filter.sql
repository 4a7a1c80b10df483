-- Published registrations of classes 9, 35 and 42 registered 1990 to 2009, per decade.
SELECT CAST(floor(year(a.registration_date) / 10) * 10 AS BIGINT) AS decade, count(*) AS count
FROM application_main a
JOIN cipo_classification c ON c.application_number = a.application_number
JOIN nice_classification_codes n ON n.nice_classification_code = c.nice_classification_code
WHERE a.wipo_status_code = 7 AND year(a.registration_date) BETWEEN 1990 AND 2009
  AND n.nice_classification_description IN
      (SELECT nice_classification_description FROM nice_classification_codes WHERE nice_classification_code IN (9, 35, 42))
GROUP BY 1
