-- First and last publish time and publish count per claim.
SELECT claim_number, min(entered_on) AS first_publish_date, max(entered_on) AS last_publish_date,
       count(*) AS published_count
FROM reserving_tool WHERE is_published = 1
GROUP BY claim_number
