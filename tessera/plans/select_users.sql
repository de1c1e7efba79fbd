-- Users whose company contains 'security' or 'crm' in any case.
SELECT * FROM crm_user
WHERE strpos(lower(company), 'security') > 0 OR strpos(lower(company), 'crm') > 0
