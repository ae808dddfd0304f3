-- The five published worksheets with the largest four-part total.
SELECT reserving_tool_id, claim_number, entered_on AS published_date,
       medical_amount + td_amount + pd_amount + expense_amount AS total_reserving_amount
FROM reserving_tool
WHERE is_published = 1
ORDER BY total_reserving_amount DESC NULLS LAST, reserving_tool_id
LIMIT 5
