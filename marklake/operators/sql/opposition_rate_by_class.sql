-- Share of each class's applications that drew an opposition.
WITH c AS (SELECT DISTINCT c.application_number, n.nice_classification_description
           FROM cipo_classification c
           JOIN nice_classification_codes n ON n.nice_classification_code = c.nice_classification_code
           WHERE c.application_number IS NOT NULL),
     o AS (SELECT DISTINCT application_number FROM opposition_case WHERE application_number IS NOT NULL)
SELECT nice_classification_description, count(*) AS n_applications, count(o.application_number) AS n_opposed,
       count(o.application_number) / count(*) AS rate
FROM c LEFT JOIN o ON o.application_number = c.application_number GROUP BY 1
