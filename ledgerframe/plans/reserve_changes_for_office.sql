-- Distinct reserve changes entered by San Francisco staff, with the office text.
SELECT DISTINCT o.office_desc, r.reserve_id, r.claimant_id, r.reserve_type_id, r.reserve_amount,
       r.entered_by, r.entered_date
FROM reserve r
JOIN staff s ON lower(rtrim(r.entered_by)) = lower(rtrim(s.user_name))
JOIN office o ON o.office_id = s.office_id
WHERE lower(rtrim(o.office_desc)) = 'san francisco'
