-- Worst case, and the best case stored from the worksheet as half the medical amount.
SELECT m.reserving_tool_id, m.claim_number, m.medical_amount * 2 AS worst_case_medical_reserve,
       w.medical_amount * 0.5 AS best_case_medical_reserve
FROM reserving_tool m
LEFT JOIN reserving_tool w ON w.reserving_tool_id = m.reserving_tool_id
WHERE coalesce(length(m.claim_number) <= 30, true)
