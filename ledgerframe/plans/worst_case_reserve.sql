-- Twice the medical amount of every worksheet whose claim number fits 30 characters.
SELECT reserving_tool_id, claim_number, medical_amount * 2 AS worst_case_medical_reserve
FROM reserving_tool
WHERE coalesce(length(claim_number) <= 30, true)
