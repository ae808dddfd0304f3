-- Latest published worksheet per claim on or before 1 January 2019.
SELECT claim_number, max(entered_on) AS last_published_date
FROM reserving_tool
WHERE is_published = 1 AND entered_on < TIMESTAMP '2019-01-02 00:00:00'
GROUP BY claim_number
