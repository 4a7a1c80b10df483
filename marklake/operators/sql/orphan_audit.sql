-- Child rows whose application number matches no application, per child table.
WITH c AS (
  SELECT 'interested_party' AS t, application_number AS k FROM interested_party
  UNION ALL SELECT 'cipo_classification', application_number FROM cipo_classification
  UNION ALL SELECT 'opposition_case', application_number FROM opposition_case)
SELECT t AS table_name, count(*) AS n_rows, count(*) FILTER (WHERE k IS NULL) AS n_null_key,
       count(*) FILTER (WHERE k IS NOT NULL AND k NOT IN (SELECT application_number FROM application_main)) AS n_orphans
FROM c GROUP BY t
