-- Active registrations by expiry month, from the snapshot month on.
SELECT date_trunc('month', expiry_date)::DATE AS month, count(*) AS count
FROM application_main
WHERE wipo_status_code = 7 AND cipo_status_code = 12 AND expiry_date >= DATE '2024-03-01'
GROUP BY 1
