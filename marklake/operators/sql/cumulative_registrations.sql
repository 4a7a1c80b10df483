-- Registrations per year with their running total.
WITH y AS (SELECT CAST(year(registration_date) AS BIGINT) AS year, count(*) AS count
           FROM application_main WHERE registration_date IS NOT NULL GROUP BY 1)
SELECT CAST(floor(year / 10) * 10 AS BIGINT) AS decade, year, count,
       CAST(sum(count) OVER (ORDER BY year) AS BIGINT) AS cumulative FROM y
