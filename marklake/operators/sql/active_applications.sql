-- Staged applications with WIPO status 7 and national status 12.
SELECT a.application_number AS application_id, a.filing_date, a.publication_date, a.registration_date,
       a.wipo_status_code, w.wipo_status_description, a.cipo_status_code, c.cipo_status_description,
       a.mark_verbal_element_text AS trademark_text, a.trademark_class_code
FROM application_main a
LEFT JOIN wipo_status_codes w ON w.wipo_status_code = a.wipo_status_code
LEFT JOIN cipo_status_codes c ON c.cipo_status_code = a.cipo_status_code
WHERE a.wipo_status_code = 7 AND a.cipo_status_code = 12
