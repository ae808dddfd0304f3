-- Claims whose distinct-change total reaches the examiner's reserve limit.
WITH r AS (SELECT DISTINCT reserve_id, claimant_id, reserve_amount FROM reserve),
t AS (
    SELECT cl.claim_id, sum(r.reserve_amount) AS total
    FROM r JOIN claimant cl ON cl.claimant_id = r.claimant_id
    GROUP BY cl.claim_id
)
SELECT c.claim_number, s.user_name AS examiner_code, s.reserve_limit, t.total AS total_reserve_amount
FROM claim c
JOIN staff s ON lower(rtrim(s.user_name)) = lower(rtrim(c.examiner_code))
JOIN t ON t.claim_id = c.claim_id
WHERE s.reserve_limit IS NOT NULL AND t.total >= s.reserve_limit
