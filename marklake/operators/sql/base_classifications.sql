-- Application number and Nice class code, one row per source row.
SELECT application_number, nice_classification_code FROM cipo_classification
