-- Subscribers of the report's zero bucket per service and likely cause.
WITH zero AS (
    SELECT country_code, platform, accountid FROM linked_subscriptions GROUP BY ALL HAVING sum(total_transactions) = 0
), members AS (
    SELECT a.*, s.handled_by, regexp_replace(a.msisdn, '^\+', '') AS phone
    FROM active_subscriptions a JOIN zero USING (country_code, platform, accountid)
    JOIN service_rule_assignment s USING (country_code, platform, gateway, operator_code, service_identifier1, service_identifier2, frequency)
    WHERE NOT s.muted AND country_code IN (SELECT country_code FROM review_countries)
), now_ AS (
    SELECT DISTINCT country_code, regexp_replace(msisdn, '^\+', '') AS phone FROM usage_per_user
), before_ AS (
    SELECT DISTINCT country_code, regexp_replace(msisdn, '^\+', '') AS phone FROM charge_attempts
    WHERE tariff > 0 AND timestamp < TIMESTAMP '{W_START}'
)
SELECT m.country_code, m.platform, m.gateway, m.operator_code, m.service_identifier1, m.service_identifier2, m.frequency,
       CASE WHEN m.platform <> 'mcb' AND p.country_code IS NULL THEN 'no_schedule'
            WHEN m.platform <> 'mcb' AND p.schedule_status IS DISTINCT FROM 'A' THEN 'ended_schedule'
            WHEN m.platform <> 'mcb' AND coalesce(p.tariff, 0) <= 0 THEN 'free'
            WHEN n.phone IS NOT NULL THEN 'other_key'
            WHEN b.phone IS NOT NULL THEN 'stopped'
            ELSE 'never_tried' END AS cause,
       m.handled_by, count(*) AS subscribers
FROM members m
LEFT JOIN picked_schedules p ON p.country_code = m.country_code AND p.serviceid = m.serviceid AND p.operator_code = m.operator_code
LEFT JOIN now_ n ON n.country_code = m.country_code AND n.phone = m.phone
LEFT JOIN before_ b ON b.country_code = m.country_code AND b.phone = m.phone
GROUP BY ALL
