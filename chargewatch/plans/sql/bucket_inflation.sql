-- How far each reported service's buckets exceed its active users, and its fanned-out subscriptions.
WITH per AS (
    SELECT country_code, platform, gateway, operator_code, service_identifier1, service_identifier2, frequency,
           any_value(active_users) AS active_users, CAST(sum(users) AS BIGINT) AS bucket_users
    FROM weekly_billing_report GROUP BY ALL
), fan AS (
    SELECT country_code, platform, gateway, operator_code, service_identifier1, service_identifier2, frequency,
           count(*) AS fanned_out
    FROM subscription_pairs WHERE paired_rows >= 2 GROUP BY ALL
)
SELECT p.*, CAST(greatest(p.bucket_users - p.active_users, 0) AS BIGINT) AS excess,
       CAST(coalesce(f.fanned_out, 0) AS BIGINT) AS fanned_out
FROM per p LEFT JOIN fan f
  ON f.country_code = p.country_code AND f.platform = p.platform AND f.gateway = p.gateway
 AND f.operator_code = p.operator_code AND f.service_identifier1 = p.service_identifier1
 AND f.service_identifier2 = p.service_identifier2 AND f.frequency = p.frequency
