-- Class rows of a known Nice code with the class description; repeats kept.
SELECT c.application_number AS application_id, c.nice_classification_code, n.nice_classification_description
FROM cipo_classification c
JOIN nice_classification_codes n ON n.nice_classification_code = c.nice_classification_code
