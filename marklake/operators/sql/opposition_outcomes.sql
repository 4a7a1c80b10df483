-- Oppositions by year, national status code and WIPO case status.
SELECT CAST(year(opposition_date) AS BIGINT) AS year, opposition_case_status_code, wipo_opposition_case_status,
       count(*) AS count
FROM opposition_case WHERE opposition_date IS NOT NULL GROUP BY 1, 2, 3
