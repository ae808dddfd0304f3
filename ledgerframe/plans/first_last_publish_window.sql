-- First and last publish pairs computed with window bounds, ordered by claim number.
WITH w AS (
    SELECT claim_number, entered_on, medical_amount,
           min(entered_on) OVER (PARTITION BY claim_number) AS f,
           max(entered_on) OVER (PARTITION BY claim_number) AS l
    FROM reserving_tool
    WHERE is_published = 1
)
SELECT a.claim_number, a.f AS first_publish_date, a.l AS last_publish_date,
       a.medical_amount AS first_medical_amount, b.medical_amount AS last_medical_amount
FROM w a JOIN w b ON a.claim_number = b.claim_number
WHERE a.entered_on = a.f AND b.entered_on = b.l
ORDER BY a.claim_number
