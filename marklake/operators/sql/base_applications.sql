-- The eight modelled application columns, one row per source row.
SELECT application_number, filing_date, publication_date, registration_date, wipo_status_code, cipo_status_code,
       mark_verbal_element_text, trademark_class_code
FROM application_main
