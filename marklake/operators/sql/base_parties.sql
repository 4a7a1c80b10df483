-- The six modelled party columns, one row per source row.
SELECT application_number, party_type_code, party_name, party_province_name, party_country_code, agent_number
FROM interested_party
