-- Supervisor and manager of every user with a complete three-level chain.
SELECT u.user_name, s.user_name AS supervisor_code, m.user_name AS manager_code
FROM staff u
JOIN staff s ON lower(rtrim(s.user_name)) = lower(rtrim(u.supervisor))
JOIN staff m ON lower(rtrim(m.user_name)) = lower(rtrim(s.supervisor))
