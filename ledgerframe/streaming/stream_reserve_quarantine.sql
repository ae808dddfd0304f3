-- Outcome of each distinct reserve change: the first failing rule, else accepted.
WITH r AS (SELECT DISTINCT * FROM reserve)
SELECT r.reserve_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM claimant c WHERE c.claimant_id = r.claimant_id) THEN 'unknown_claimant'
            WHEN r.reserve_type_id IS NULL
              OR NOT EXISTS (SELECT 1 FROM reserve_type t WHERE t.reserve_type_id = r.reserve_type_id)
                THEN 'unknown_type'
            WHEN r.reserve_amount IS NULL THEN 'missing_amount'
            WHEN r.entered_by IS NULL
              OR NOT EXISTS (SELECT 1 FROM staff s WHERE lower(rtrim(s.user_name)) = lower(rtrim(r.entered_by)))
                THEN 'unknown_user'
            ELSE 'accepted' END AS outcome
FROM r
