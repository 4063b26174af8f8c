-- The weekly report with one member row per active subscription (usage summed over its pairs).
WITH svc AS (
    SELECT * FROM service_rule_assignment
    WHERE NOT muted AND country_code IN (SELECT country_code FROM review_countries)
), members AS (
    SELECT country_code, platform, accountid, gateway, operator_code, service_identifier1,
           service_identifier2, frequency, sum(total_transactions) AS total_transactions
    FROM linked_subscriptions GROUP BY ALL
), hist AS (
    SELECT country_code, platform, gateway, operator_code, service_identifier1, service_identifier2, frequency,
           total_transactions, count(*) AS users
    FROM members GROUP BY ALL
), buckets AS (
    SELECT s.*, h.total_transactions, h.users
    FROM svc s JOIN hist h
      ON h.country_code = s.country_code AND h.platform = s.platform AND h.gateway = s.gateway
     AND h.operator_code = s.operator_code AND h.service_identifier1 = s.service_identifier1
     AND h.service_identifier2 = s.service_identifier2 AND h.frequency = s.frequency
    UNION ALL
    SELECT s.*, 0, 0 FROM svc s
    WHERE NOT EXISTS (
        SELECT 1 FROM hist h
        WHERE h.total_transactions = 0 AND h.country_code = s.country_code AND h.platform = s.platform
          AND h.gateway = s.gateway AND h.operator_code = s.operator_code
          AND h.service_identifier1 = s.service_identifier1
          AND h.service_identifier2 = s.service_identifier2 AND h.frequency = s.frequency)
)
SELECT country_code, platform, gateway, operator_code, service_identifier1, service_identifier2, frequency,
       active_users, handled_by, minimum_expected_transactions, maximum_expected_transactions, notes,
       CAST(total_transactions AS BIGINT) AS total_transactions, CAST(users AS BIGINT) AS users
FROM buckets
