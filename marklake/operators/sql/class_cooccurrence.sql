-- Applications listing both classes of each co-occurring pair of valid Nice classes.
WITH s AS (SELECT DISTINCT application_number, nice_classification_code AS code FROM cipo_classification
           WHERE application_number IS NOT NULL AND nice_classification_code BETWEEN 0 AND 45)
SELECT a.code AS class_a, b.code AS class_b, count(*) AS n_applications
FROM s a JOIN s b ON a.application_number = b.application_number AND a.code < b.code
GROUP BY 1, 2
