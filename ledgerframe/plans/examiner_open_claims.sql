-- Claims assigned to each staff user and open or reopened claimants on them.
WITH a AS (
    SELECT s.user_name, c.claim_id
    FROM staff s JOIN claim c ON lower(rtrim(c.examiner_code)) = lower(rtrim(s.user_name))
),
o AS (SELECT claim_id, count(*) AS n FROM claimant WHERE claim_status_id IN (1, 2) GROUP BY claim_id)
SELECT s.user_name, count(a.claim_id) AS claims, CAST(coalesce(sum(o.n), 0) AS BIGINT) AS open_claimants
FROM staff s
LEFT JOIN a ON a.user_name = s.user_name
LEFT JOIN o ON o.claim_id = a.claim_id
GROUP BY s.user_name
