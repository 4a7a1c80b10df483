-- Applications per filing year by trimmed, lower-cased language code.
SELECT CAST(year(filing_date) AS BIGINT) AS year, lower(trim(application_language_code)) AS language, count(*) AS count
FROM application_main WHERE filing_date IS NOT NULL GROUP BY 1, 2
