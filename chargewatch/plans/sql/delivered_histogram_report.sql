-- The weekly report bucketed by delivered attempts.
WITH svc AS (
    SELECT * FROM service_rule_assignment
    WHERE NOT muted AND country_code IN (SELECT country_code FROM review_countries)
), hist AS (
    SELECT country_code, platform, gateway, operator_code, service_identifier1, service_identifier2, frequency,
           delivered_transactions, count(*) AS users
    FROM linked_subscriptions GROUP BY ALL
), buckets AS (
    SELECT s.*, h.delivered_transactions, h.users
    FROM svc s JOIN hist h
      ON h.country_code = s.country_code AND h.platform = s.platform AND h.gateway = s.gateway
     AND h.operator_code = s.operator_code AND h.service_identifier1 = s.service_identifier1
     AND h.service_identifier2 = s.service_identifier2 AND h.frequency = s.frequency
    UNION ALL
    SELECT s.*, 0, 0 FROM svc s
    WHERE NOT EXISTS (
        SELECT 1 FROM hist h
        WHERE h.delivered_transactions = 0 AND h.country_code = s.country_code AND h.platform = s.platform
          AND h.gateway = s.gateway AND h.operator_code = s.operator_code
          AND h.service_identifier1 = s.service_identifier1
          AND h.service_identifier2 = s.service_identifier2 AND h.frequency = s.frequency)
)
SELECT country_code, platform, gateway, operator_code, service_identifier1, service_identifier2, frequency,
       active_users, handled_by,
       CAST(delivered_transactions AS BIGINT) AS delivered_transactions, CAST(users AS BIGINT) AS users
FROM buckets
