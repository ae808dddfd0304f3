-- Worst case and a projected best case of half of it, 0 kept as 0.
SELECT reserving_tool_id, claim_number, medical_amount * 2 AS worst_case_medical_reserve,
       CASE WHEN medical_amount * 2 = 0 THEN 0 ELSE medical_amount * 2 / 2 END AS best_case_medical_reserve
FROM reserving_tool
