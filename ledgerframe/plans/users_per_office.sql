-- Staff count per office description, offices without staff as 0.
SELECT o.office_desc AS office, count(s.user_name) AS user_count
FROM office o
LEFT JOIN staff s ON s.office_id = o.office_id
GROUP BY o.office_desc
ORDER BY user_count DESC
