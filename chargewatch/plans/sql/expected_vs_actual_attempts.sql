-- Attempts the schedule implies against attempts linked, per service (muted included).
WITH sums AS (
    SELECT country_code, platform, gateway, operator_code, service_identifier1, service_identifier2, frequency,
           sum(total_transactions) AS la, sum(delivered_transactions) AS ld
    FROM linked_subscriptions GROUP BY ALL
)
SELECT s.country_code, s.platform, s.gateway, s.operator_code, s.service_identifier1, s.service_identifier2,
       s.frequency, s.active_users,
       CAST(CASE WHEN s.frequency > 0 THEN s.active_users * s.frequency END AS BIGINT) AS expected_attempts,
       CAST(coalesce(m.la, 0) AS BIGINT) AS linked_attempts,
       CAST(coalesce(m.ld, 0) AS BIGINT) AS linked_delivered,
       CAST(coalesce(m.la, 0) AS DOUBLE) / CASE WHEN s.frequency > 0 THEN s.active_users * s.frequency END AS ratio
FROM service_rule_assignment s
LEFT JOIN sums m
  ON m.country_code = s.country_code AND m.platform = s.platform AND m.gateway = s.gateway
 AND m.operator_code = s.operator_code AND m.service_identifier1 = s.service_identifier1
 AND m.service_identifier2 = s.service_identifier2 AND m.frequency = s.frequency
