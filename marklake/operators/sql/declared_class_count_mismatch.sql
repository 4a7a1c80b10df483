-- Declared class counts that differ from the distinct valid class codes on record.
WITH d AS (SELECT DISTINCT application_number, total_nice_classifications_number AS declared FROM application_main
           WHERE total_nice_classifications_number IS NOT NULL),
     c AS (SELECT application_number, count(DISTINCT nice_classification_code) AS actual FROM cipo_classification
           WHERE nice_classification_code BETWEEN 0 AND 45 GROUP BY 1)
SELECT d.application_number, d.declared, CAST(coalesce(c.actual, 0) AS BIGINT) AS actual
FROM d LEFT JOIN c ON c.application_number = d.application_number
WHERE d.declared <> coalesce(c.actual, 0)
