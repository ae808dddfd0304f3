-- Latest examiner entry per claim from the claim log; ties at the latest time all appear.
WITH e AS (
    SELECT DISTINCT claim_log_id, pk, new_value, entry_date
    FROM claim_log
    WHERE lower(rtrim(field_name)) = 'examinercode' AND entry_date IS NOT NULL
),
m AS (SELECT pk, max(entry_date) AS latest FROM e GROUP BY pk)
SELECT e.pk AS claim_id, e.new_value AS current_examiner, e.entry_date AS assigned_date
FROM e JOIN m ON e.pk = m.pk AND e.entry_date = m.latest
ORDER BY claim_id
