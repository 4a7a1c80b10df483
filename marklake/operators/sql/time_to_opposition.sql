-- Days from earliest publication to opposition, per opposition year.
WITH p AS (SELECT application_number, min(publication_date) AS published FROM application_main
           WHERE publication_date IS NOT NULL GROUP BY 1)
SELECT CAST(year(o.opposition_date) AS BIGINT) AS year, count(*) AS n,
       avg(date_diff('day', p.published, o.opposition_date)) AS avg_days,
       CAST(min(date_diff('day', p.published, o.opposition_date)) AS BIGINT) AS min_days,
       CAST(max(date_diff('day', p.published, o.opposition_date)) AS BIGINT) AS max_days
FROM opposition_case o JOIN p ON p.application_number = o.application_number
WHERE o.opposition_date IS NOT NULL GROUP BY 1
