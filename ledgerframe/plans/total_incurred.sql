-- Total incurred per claimant with its claim number.
WITH r AS (SELECT DISTINCT reserve_id, claimant_id, reserve_amount FROM reserve)
SELECT r.claimant_id, c.claim_number, sum(r.reserve_amount) AS total_incurred_amount
FROM r
JOIN claimant cl ON cl.claimant_id = r.claimant_id
JOIN claim c ON c.claim_id = cl.claim_id
GROUP BY r.claimant_id, c.claim_number
ORDER BY r.claimant_id
