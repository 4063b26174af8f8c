-- Unmatched usage whose phone differs from an active subscriber's only by a leading '+'.
SELECT DISTINCT u.country_code, u.rockman_id, u.msisdn, u.gateway, u.operator_code, u.service_identifier1,
       u.service_identifier2, u.platform, a.msisdn AS subscriber_msisdn, u.total_transactions
FROM unmatched_attempts u JOIN active_subscriptions a
  ON a.country_code = u.country_code
 AND ((u.msisdn LIKE '+%' AND substr(u.msisdn, 2) = a.msisdn)
      OR (a.msisdn LIKE '+%' AND substr(a.msisdn, 2) = u.msisdn))
