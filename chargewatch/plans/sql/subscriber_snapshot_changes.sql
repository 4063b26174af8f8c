-- Subscriptions that differ between two moments.
WITH o AS (
    SELECT * FROM subscription_history
    WHERE valid_from <= TIMESTAMP '2024-03-18 00:00:00' AND coalesce(valid_to > TIMESTAMP '2024-03-18 00:00:00', true)
), n AS (
    SELECT * FROM subscription_history
    WHERE valid_from <= TIMESTAMP '2024-04-01 00:00:00' AND coalesce(valid_to > TIMESTAMP '2024-04-01 00:00:00', true)
)
SELECT country_code, platform, accountid,
       CASE WHEN o.valid_from IS NULL THEN 'added' WHEN n.valid_from IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.status AS old_status, o.operator_code AS old_operator_code, n.status AS new_status, n.operator_code AS new_operator_code
FROM o FULL JOIN n USING (country_code, platform, accountid)
WHERE o.valid_from IS NULL OR n.valid_from IS NULL OR o.status IS DISTINCT FROM n.status
   OR o.operator_code IS DISTINCT FROM n.operator_code
