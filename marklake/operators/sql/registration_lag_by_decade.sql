-- Filing-to-registration days per filing decade.
WITH l AS (SELECT CAST(floor(year(filing_date) / 10) * 10 AS BIGINT) AS decade,
                  date_diff('day', filing_date, registration_date) AS lag
           FROM application_main WHERE filing_date IS NOT NULL AND registration_date IS NOT NULL)
SELECT decade, count(*) FILTER (WHERE lag >= 0) AS n, count(*) FILTER (WHERE lag < 0) AS n_negative,
       avg(lag) FILTER (WHERE lag >= 0) AS avg_days, CAST(min(lag) FILTER (WHERE lag >= 0) AS BIGINT) AS min_days,
       CAST(max(lag) FILTER (WHERE lag >= 0) AS BIGINT) AS max_days
FROM l GROUP BY decade
