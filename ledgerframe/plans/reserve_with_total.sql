-- Changes on claim 500008648-1 with the claim total; an error when two claimants have changes.
WITH r AS (
    SELECT DISTINCT r.reserve_id, r.claimant_id, r.reserve_amount, c.claim_number
    FROM reserve r
    JOIN claimant cl ON cl.claimant_id = r.claimant_id
    JOIN claim c ON c.claim_id = cl.claim_id
    WHERE c.claim_number = '500008648-1'
)
SELECT reserve_id, claim_number, reserve_amount,
       CASE WHEN (SELECT count(DISTINCT claimant_id) FROM r) > 1
            THEN error('more than one claimant has reserve changes')
            ELSE (SELECT sum(reserve_amount) FROM r) END AS total_reserve_amount
FROM r
