-- Scheduled charges that were not delivered, cut off at zero per subscriber, and their price.
WITH per_sub AS (
    SELECT country_code, platform, gateway, operator_code, service_identifier1, service_identifier2, frequency, tariff, accountid,
           greatest(frequency - charged, 0) AS missed
    FROM (
        SELECT country_code, platform, gateway, operator_code, service_identifier1, service_identifier2, frequency, tariff, accountid,
               sum(delivered_transactions) AS charged
        FROM linked_subscriptions WHERE frequency > 0 AND tariff > 0 GROUP BY ALL)
)
SELECT s.country_code, s.platform, s.gateway, s.operator_code, s.service_identifier1, s.service_identifier2, s.frequency, s.handled_by,
       count(*) AS subscribers, count(*) FILTER (missed > 0) AS short_subscribers, CAST(sum(missed) AS BIGINT) AS missed_charges,
       CAST(sum(CAST(missed AS DECIMAL(12, 0)) * tariff) AS DECIMAL(28, 4)) AS missed_amount
FROM per_sub m JOIN service_rule_assignment s
  ON NOT s.muted AND s.country_code = m.country_code AND s.platform = m.platform AND s.gateway = m.gateway
 AND s.operator_code = m.operator_code AND s.service_identifier1 = m.service_identifier1
 AND s.service_identifier2 = m.service_identifier2 AND s.frequency = m.frequency
GROUP BY ALL
