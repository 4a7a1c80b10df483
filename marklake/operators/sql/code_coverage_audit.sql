-- Code values the code tables do not know, with their row counts.
SELECT 'application_main.wipo_status_code' AS column_name, CAST(wipo_status_code AS INT) AS code, count(*) AS n_rows
FROM application_main WHERE wipo_status_code IS NULL OR wipo_status_code NOT IN (SELECT wipo_status_code FROM wipo_status_codes) GROUP BY 1, 2
UNION ALL
SELECT 'application_main.cipo_status_code', CAST(cipo_status_code AS INT), count(*)
FROM application_main WHERE cipo_status_code IS NULL OR cipo_status_code NOT IN (SELECT cipo_status_code FROM cipo_status_codes) GROUP BY 1, 2
UNION ALL
SELECT 'interested_party.party_type_code', CAST(party_type_code AS INT), count(*)
FROM interested_party WHERE party_type_code IS NULL OR party_type_code NOT IN (SELECT party_type_code FROM party_type_codes) GROUP BY 1, 2
UNION ALL
SELECT 'cipo_classification.nice_classification_code', CAST(nice_classification_code AS INT), count(*)
FROM cipo_classification WHERE nice_classification_code IS NULL
   OR nice_classification_code NOT IN (SELECT nice_classification_code FROM nice_classification_codes) GROUP BY 1, 2
