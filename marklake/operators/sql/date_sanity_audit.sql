-- Application rows breaking each life-cycle date rule.
SELECT * FROM (VALUES
  ('registration_before_filing', (SELECT count(*) FROM application_main WHERE registration_date < filing_date)),
  ('registration_after_snapshot', (SELECT count(*) FROM application_main WHERE registration_date > DATE '2024-03-06')),
  ('status_after_snapshot', (SELECT count(*) FROM application_main WHERE current_status_date > DATE '2024-03-06')),
  ('filing_missing', (SELECT count(*) FROM application_main WHERE filing_date IS NULL)),
  ('date_before_1865', (SELECT count(*) FROM application_main
                        WHERE filing_date < DATE '1865-01-01' OR registration_date < DATE '1865-01-01'))
) AS t(rule, n_rows)
