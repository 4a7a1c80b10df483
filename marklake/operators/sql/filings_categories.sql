-- Application-class rows per filing decade, year and class description.
SELECT CAST(floor(year(a.filing_date) / 10) * 10 AS BIGINT) AS decade, CAST(year(a.filing_date) AS BIGINT) AS year,
       n.nice_classification_description, count(*) AS count
FROM application_main a
JOIN cipo_classification c ON c.application_number = a.application_number
JOIN nice_classification_codes n ON n.nice_classification_code = c.nice_classification_code
WHERE a.filing_date IS NOT NULL GROUP BY 1, 2, 3
