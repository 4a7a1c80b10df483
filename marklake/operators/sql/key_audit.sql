-- Whether the application-number key holds, per source table.
WITH k AS (
  SELECT 'application_main' AS t, application_number AS k FROM application_main
  UNION ALL SELECT 'interested_party', application_number FROM interested_party
  UNION ALL SELECT 'cipo_classification', application_number FROM cipo_classification
  UNION ALL SELECT 'opposition_case', application_number FROM opposition_case),
g AS (SELECT t, k, count(*) AS n FROM k GROUP BY t, k)
SELECT t AS table_name, CAST(sum(n) AS BIGINT) AS n_rows, count(k) AS n_keys,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS n_null_keys,
       count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS n_duplicate_keys
FROM g GROUP BY t
