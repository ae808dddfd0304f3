-- Per-claim reserve balance in the five buckets, all claimants of the claim combined.
WITH changes AS (
    SELECT DISTINCT r.reserve_id, r.claimant_id, r.reserve_amount,
           CASE WHEN t.parent_id IN (1, 2, 3, 4, 5) THEN t.parent_id
                WHEN t.reserve_type_id IN (1, 2, 3, 4, 5) THEN t.reserve_type_id END AS bucket
    FROM reserve r
    JOIN reserve_type t ON t.reserve_type_id = r.reserve_type_id
)
SELECT c.claim_id, c.claim_number,
       sum(CASE WHEN bucket = 1 THEN reserve_amount END) AS bucket_1,
       sum(CASE WHEN bucket = 2 THEN reserve_amount END) AS bucket_2,
       sum(CASE WHEN bucket = 3 THEN reserve_amount END) AS bucket_3,
       sum(CASE WHEN bucket = 4 THEN reserve_amount END) AS bucket_4,
       sum(CASE WHEN bucket = 5 THEN reserve_amount END) AS bucket_5
FROM changes ch
JOIN claimant cl ON cl.claimant_id = ch.claimant_id
JOIN claim c ON c.claim_id = cl.claim_id
WHERE ch.bucket IS NOT NULL
GROUP BY c.claim_id, c.claim_number
