-- Application numbers carrying two or more different records (NULL equals NULL).
SELECT application_number, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_versions
FROM (SELECT *, count(*) AS n FROM application_main GROUP BY ALL)
GROUP BY application_number HAVING count(*) >= 2
