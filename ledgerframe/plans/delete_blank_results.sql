-- 2018-19 rows without a submission time are removed.
SELECT * FROM gt_results
WHERE NOT (school_year = '2018-19' AND submitted_at IS NULL)
