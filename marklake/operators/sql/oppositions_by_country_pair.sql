-- Oppositions by plaintiff contact country and defendant contact country.
SELECT contact_country_code_of_plaintiff AS plaintiff_country, contact_country_code_of_defendant AS defendant_country,
       count(*) AS count
FROM opposition_case GROUP BY 1, 2
