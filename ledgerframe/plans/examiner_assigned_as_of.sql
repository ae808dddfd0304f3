-- Latest examiner assignment per claim on or before 1 January 2019.
SELECT pk AS claim_id, max(entry_date) AS examiner_assigned_date
FROM claim_log
WHERE lower(rtrim(field_name)) = 'examinercode'
  AND entry_date < TIMESTAMP '2019-01-02 00:00:00'
GROUP BY pk
