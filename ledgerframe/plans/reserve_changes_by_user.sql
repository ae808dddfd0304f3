-- Distinct reserve changes per office-1 user; user names match ignoring case and trailing spaces.
SELECT s.user_name AS entered_by, count(DISTINCT r.reserve_id) AS reserve_changes
FROM reserve r
JOIN staff s ON lower(rtrim(r.entered_by)) = lower(rtrim(s.user_name))
WHERE s.office_id = 1
GROUP BY s.user_name
