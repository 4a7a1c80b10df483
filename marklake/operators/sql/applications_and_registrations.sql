-- Filings and registrations per decade, 0 where a side has no rows.
WITH f AS (SELECT CAST(floor(year(filing_date) / 10) * 10 AS BIGINT) AS period, count(*) AS n
           FROM application_main WHERE filing_date IS NOT NULL GROUP BY 1),
     r AS (SELECT CAST(floor(year(registration_date) / 10) * 10 AS BIGINT) AS period, count(*) AS n
           FROM application_main WHERE registration_date IS NOT NULL GROUP BY 1)
SELECT coalesce(f.period, r.period) AS period, CAST(coalesce(f.n, 0) AS BIGINT) AS filings,
       CAST(coalesce(r.n, 0) AS BIGINT) AS registrations
FROM f FULL OUTER JOIN r ON f.period = r.period
