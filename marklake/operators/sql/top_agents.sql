-- The twenty agents on the most distinct applications.
WITH c AS (SELECT agent_number, count(DISTINCT application_number) AS n_applications FROM interested_party
           WHERE agent_number IS NOT NULL AND application_number IS NOT NULL GROUP BY 1)
SELECT agent_number, n_applications, position FROM (
  SELECT *, row_number() OVER (ORDER BY n_applications DESC, agent_number) AS position FROM c)
WHERE position <= 20
