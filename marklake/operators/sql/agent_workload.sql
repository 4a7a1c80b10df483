-- Distinct applications and joined party rows per agent and filing year.
SELECT p.agent_number, CAST(year(a.filing_date) AS BIGINT) AS year,
       count(DISTINCT p.application_number) AS n_applications, count(*) AS n_party_rows
FROM interested_party p JOIN application_main a ON a.application_number = p.application_number
WHERE p.agent_number IS NOT NULL AND a.filing_date IS NOT NULL
GROUP BY 1, 2
