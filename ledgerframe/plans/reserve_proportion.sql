-- Changes on claim 500008648-1 with the claimant's total and the change's share.
WITH r AS (
    SELECT DISTINCT r.reserve_id, r.claimant_id, r.reserve_amount, c.claim_number
    FROM reserve r
    JOIN claimant cl ON cl.claimant_id = r.claimant_id
    JOIN claim c ON c.claim_id = cl.claim_id
    WHERE c.claim_number = '500008648-1'
),
t AS (SELECT claimant_id, sum(reserve_amount) AS total FROM r GROUP BY claimant_id)
SELECT r.reserve_id, r.claim_number, r.reserve_amount, t.total AS total_reserve_amount,
       CASE WHEN t.total = 0 THEN NULL ELSE r.reserve_amount / t.total END AS reserve_proportion
FROM r JOIN t ON t.claimant_id = r.claimant_id
