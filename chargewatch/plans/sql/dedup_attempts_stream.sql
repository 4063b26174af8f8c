-- The distinct attempt rows.
SELECT DISTINCT * FROM charge_attempts
