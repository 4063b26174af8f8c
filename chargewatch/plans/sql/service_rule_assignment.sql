-- Active users per service with the best-scoring rule's attributes and the muted flag.
WITH svc AS (
    SELECT country_code, platform, gateway, operator_code, service_identifier1, service_identifier2, frequency,
           CAST(count(*) AS BIGINT) AS active_users
    FROM active_subscriptions
    WHERE country_code IS NOT NULL AND platform IS NOT NULL AND gateway IS NOT NULL
      AND operator_code IS NOT NULL AND service_identifier1 IS NOT NULL
      AND service_identifier2 IS NOT NULL AND frequency IS NOT NULL
    GROUP BY ALL
), cand AS (
    SELECT s.country_code, s.platform, s.gateway, s.operator_code, s.service_identifier1,
           s.service_identifier2, s.frequency, r.rule_order, r.handled_by,
           r.minimum_expected_transactions, r.maximum_expected_transactions, r.notes,
           (CASE WHEN r.gateway = s.gateway THEN 1 ELSE 0 END
            + CASE WHEN r.operator_code = s.operator_code THEN 2 ELSE 0 END
            + CASE WHEN r.service_identifier1 = s.service_identifier1 THEN 4 ELSE 0 END
            + CASE WHEN r.service_identifier2 = s.service_identifier2 THEN 8 ELSE 0 END) AS score
    FROM svc s
    JOIN load_review_rules r
      ON r.country_code = s.country_code
     AND (r.gateway = '*' OR r.gateway = s.gateway)
     AND (r.operator_code = '*' OR r.operator_code = s.operator_code)
     AND (r.service_identifier1 = '*' OR r.service_identifier1 = s.service_identifier1)
     AND (r.service_identifier2 = '*' OR r.service_identifier2 = s.service_identifier2)
), best AS (
    SELECT *, row_number() OVER (
        PARTITION BY country_code, platform, gateway, operator_code, service_identifier1,
                     service_identifier2, frequency
        ORDER BY score DESC, rule_order) AS rn
    FROM cand WHERE score > 0
), assigned AS (
    SELECT s.*,
           coalesce(b.handled_by, '?') AS handled_by,
           coalesce(b.minimum_expected_transactions, '?') AS minimum_expected_transactions,
           coalesce(b.maximum_expected_transactions, '?') AS maximum_expected_transactions,
           coalesce(b.notes, '?') AS notes
    FROM svc s
    LEFT JOIN best b
      ON b.rn = 1 AND b.country_code = s.country_code AND b.platform = s.platform AND b.gateway = s.gateway
     AND b.operator_code = s.operator_code AND b.service_identifier1 = s.service_identifier1
     AND b.service_identifier2 = s.service_identifier2 AND b.frequency = s.frequency
)
SELECT *,
       coalesce(TRY_CAST(trim(minimum_expected_transactions) AS DOUBLE) < 0
                AND TRY_CAST(trim(maximum_expected_transactions) AS DOUBLE) < 0, false) AS muted
FROM assigned
