-- Medical amount at each claim's first and last publish; tied rows multiply.
WITH p AS (SELECT * FROM reserving_tool WHERE is_published = 1),
b AS (SELECT claim_number, min(entered_on) AS f, max(entered_on) AS l FROM p GROUP BY claim_number)
SELECT b.claim_number, b.f AS first_publish_date, b.l AS last_publish_date,
       pf.medical_amount AS first_medical_amount, pl.medical_amount AS last_medical_amount
FROM b
JOIN p pf ON pf.claim_number = b.claim_number AND pf.entered_on = b.f
JOIN p pl ON pl.claim_number = b.claim_number AND pl.entered_on = b.l
