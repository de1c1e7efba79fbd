-- Selected users with the role of the user named as their manager.
SELECT u.user_id, u.role_name, u.manager_id, m.role_name AS manager_role
FROM crm_user u LEFT JOIN crm_user m ON m.user_id = u.manager_id
WHERE strpos(lower(u.company), 'security') > 0 OR strpos(lower(u.company), 'crm') > 0
