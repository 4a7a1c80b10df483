-- Application rows per filing decade and year.
SELECT CAST(floor(year(filing_date) / 10) * 10 AS BIGINT) AS decade, CAST(year(filing_date) AS BIGINT) AS year,
       count(*) AS count
FROM application_main WHERE filing_date IS NOT NULL GROUP BY 1, 2
