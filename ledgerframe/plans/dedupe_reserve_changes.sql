-- One row per reserve change; repeated deliveries are exact copies.
SELECT DISTINCT * FROM reserve
