-- Reserve types plus one 'fatality misc' type under the fatality bucket.
SELECT reserve_type_id, is_active, code, description, parent_id FROM reserve_type
UNION ALL
SELECT CAST(max(reserve_type_id) + 1 AS INTEGER), 1, '', 'fatality misc', 10 FROM reserve_type
