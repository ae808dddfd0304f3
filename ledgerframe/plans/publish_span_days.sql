-- Calendar days between first and last publish per claim, longest first.
SELECT claim_number, min(entered_on) AS first_publish_date, max(entered_on) AS last_publish_date,
       CAST(CAST(max(entered_on) AS DATE) - CAST(min(entered_on) AS DATE) AS INTEGER) AS difference
FROM reserving_tool
WHERE is_published = 1
GROUP BY claim_number
ORDER BY difference DESC
