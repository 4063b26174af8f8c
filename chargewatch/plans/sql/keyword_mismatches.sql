-- Unmatched usage whose keyword differs from an id-less active subscriber's (same phone and platform)
-- only by case or surrounding spaces, outside BE (which does not link on the keyword).
SELECT DISTINCT u.country_code, u.rockman_id, u.msisdn, u.gateway, u.operator_code, u.service_identifier1,
       u.service_identifier2, u.platform, a.service_identifier2 AS subscriber_keyword, u.total_transactions
FROM unmatched_attempts u JOIN active_subscriptions a
  ON a.country_code = u.country_code AND a.msisdn = u.msisdn AND a.platform = u.platform
 AND a.rockman_id IS NULL AND a.country_code <> 'BE'
 AND upper(trim(a.service_identifier2)) = upper(trim(u.service_identifier2))
 AND a.service_identifier2 <> u.service_identifier2
