-- Filing counts per (decade, year) and per decade, told apart by level.
WITH y AS (SELECT CAST(floor(year(filing_date) / 10) * 10 AS BIGINT) AS decade, CAST(year(filing_date) AS BIGINT) AS year,
                  count(*) AS count FROM application_main WHERE filing_date IS NOT NULL GROUP BY 1, 2)
SELECT 'year' AS level, decade, year, CAST(count AS BIGINT) AS count FROM y
UNION ALL
SELECT 'decade', decade, NULL, CAST(sum(count) AS BIGINT) FROM y GROUP BY decade
