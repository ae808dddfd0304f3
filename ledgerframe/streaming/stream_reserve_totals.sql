-- Per-claimant balance, distinct change count and latest change time.
WITH r AS (SELECT DISTINCT * FROM reserve)
SELECT claimant_id, sum(reserve_amount) AS total_reserve_amount, count(*) AS change_count,
       max(entered_date) AS last_entered_date
FROM r GROUP BY claimant_id
