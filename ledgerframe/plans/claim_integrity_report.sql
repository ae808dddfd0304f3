-- Failing key, reference and length checks across the claim tables, with affected row counts.
WITH r AS (SELECT DISTINCT reserve_id, claimant_id, reserve_type_id, entered_by FROM reserve),
l AS (SELECT DISTINCT claim_log_id, pk FROM claim_log)
SELECT 'claimant_pk' AS "check", CAST(claimant_id AS VARCHAR) AS value, count(*) AS "rows"
FROM claimant GROUP BY claimant_id HAVING count(*) > 1
UNION ALL
SELECT 'claimant_claim', CAST(claim_id AS VARCHAR), count(*)
FROM claimant x WHERE NOT EXISTS (SELECT 1 FROM claim c WHERE c.claim_id = x.claim_id)
GROUP BY claim_id
UNION ALL
SELECT 'claimant_patient', CAST(patient_id AS VARCHAR), count(*)
FROM claimant x
WHERE patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patient p WHERE p.patient_id = x.patient_id)
GROUP BY patient_id
UNION ALL
SELECT 'reserve_claimant', CAST(claimant_id AS VARCHAR), count(*)
FROM r WHERE NOT EXISTS (SELECT 1 FROM claimant c WHERE c.claimant_id = r.claimant_id)
GROUP BY claimant_id
UNION ALL
SELECT 'reserve_type', CAST(reserve_type_id AS VARCHAR), count(*)
FROM r
WHERE reserve_type_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM reserve_type t WHERE t.reserve_type_id = r.reserve_type_id)
GROUP BY reserve_type_id
UNION ALL
SELECT 'reserve_user', entered_by, count(*)
FROM r
WHERE entered_by IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM staff s WHERE lower(rtrim(s.user_name)) = lower(rtrim(r.entered_by)))
GROUP BY entered_by
UNION ALL
SELECT 'claim_examiner', examiner_code, count(*)
FROM claim c
WHERE examiner_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM staff s WHERE lower(rtrim(s.user_name)) = lower(rtrim(c.examiner_code)))
GROUP BY examiner_code
UNION ALL
SELECT 'log_claim', CAST(pk AS VARCHAR), count(*)
FROM l WHERE NOT EXISTS (SELECT 1 FROM claim c WHERE c.claim_id = l.pk)
GROUP BY pk
UNION ALL
SELECT 'tool_claim', claim_number, count(*)
FROM reserving_tool t WHERE NOT EXISTS (SELECT 1 FROM claim c WHERE c.claim_number = t.claim_number)
GROUP BY claim_number
UNION ALL
SELECT 'claim_number_length', claim_number, count(*)
FROM (SELECT claim_number FROM claim UNION ALL SELECT claim_number FROM reserving_tool) x
WHERE length(claim_number) > 30
GROUP BY claim_number
