-- Active registrations expiring within a year of the snapshot date.
SELECT DISTINCT application_number, mark_verbal_element_text AS trademark_text, expiry_date
FROM application_main
WHERE wipo_status_code = 7 AND cipo_status_code = 12 AND expiry_date BETWEEN DATE '2024-03-06' AND DATE '2025-03-06'
