-- Application rows per registration decade and year, any status.
SELECT CAST(floor(year(registration_date) / 10) * 10 AS BIGINT) AS decade,
       CAST(year(registration_date) AS BIGINT) AS year, count(*) AS count
FROM application_main WHERE registration_date IS NOT NULL GROUP BY 1, 2
