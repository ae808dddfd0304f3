-- Reserve total per claim and patient name, without rows breaking the declared lengths.
WITH r AS (SELECT DISTINCT reserve_id, claimant_id, reserve_amount FROM reserve),
t AS (
    SELECT c.claim_number,
           trim(p.last_name || ' ' || p.first_name || ' ' || p.middle_name) AS patient_name,
           sum(r.reserve_amount) AS total_reserve_amount
    FROM claim c
    JOIN claimant cl ON cl.claim_id = c.claim_id
    JOIN r ON r.claimant_id = cl.claimant_id
    JOIN patient p ON p.patient_id = cl.patient_id
    GROUP BY 1, 2
)
SELECT claim_number, total_reserve_amount, patient_name
FROM t
WHERE coalesce(length(claim_number) <= 30, true) AND coalesce(length(patient_name) <= 255, true)
