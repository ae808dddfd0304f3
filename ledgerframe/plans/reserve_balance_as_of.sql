-- Per-claimant balance of the distinct changes entered on or before 1 January 2019.
WITH r AS (
    SELECT DISTINCT reserve_id, claimant_id, reserve_amount
    FROM reserve
    WHERE entered_date < TIMESTAMP '2019-01-02 00:00:00'
)
SELECT r.claimant_id, c.claim_number, sum(r.reserve_amount) AS balance
FROM r
JOIN claimant cl ON cl.claimant_id = r.claimant_id
JOIN claim c ON c.claim_id = cl.claim_id
GROUP BY r.claimant_id, c.claim_number
