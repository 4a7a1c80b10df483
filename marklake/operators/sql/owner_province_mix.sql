-- Registrant rows on active registrations by province as written.
SELECT p.party_province_name AS party_province, count(*) AS count
FROM application_main a
JOIN interested_party p ON p.application_number = a.application_number
JOIN party_type_codes t ON t.party_type_code = p.party_type_code
WHERE a.wipo_status_code = 7 AND a.cipo_status_code = 12 AND p.party_type_code = 2
GROUP BY 1
