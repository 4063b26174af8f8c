-- Attempts stored more than once, equal in all 13 columns.
SELECT *, CAST(count(*) AS BIGINT) AS copies FROM charge_attempts GROUP BY ALL HAVING count(*) >= 2
