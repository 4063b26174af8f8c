-- Active subscriptions without a picked schedule, counted.
SELECT a.country_code, a.platform, a.serviceid, a.operator_code, CAST(count(*) AS BIGINT) AS subscriptions
FROM active_subscriptions a
WHERE NOT EXISTS (SELECT 1 FROM picked_schedules p WHERE p.country_code = a.country_code
                  AND p.serviceid = a.serviceid AND p.operator_code = a.operator_code)
GROUP BY ALL
