-- Registrant rows on dated published registrations by country code and registration year.
SELECT p.party_country_code AS party_country, CAST(year(a.registration_date) AS BIGINT) AS year, count(*) AS count
FROM application_main a
JOIN interested_party p ON p.application_number = a.application_number
JOIN party_type_codes t ON t.party_type_code = p.party_type_code
WHERE a.wipo_status_code = 7 AND a.registration_date IS NOT NULL AND p.party_type_code = 2
GROUP BY 1, 2
