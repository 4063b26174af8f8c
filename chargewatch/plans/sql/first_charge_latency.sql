-- Earliest delivered paid attempt at or after sign-up, per active subscription.
WITH att AS (
    SELECT country_code, coalesce(rockman_id, 'Unknown') AS rockman_id, msisdn, platform,
           coalesce(service_identifier2, 'Unknown') AS service_identifier2, timestamp
    FROM charge_attempts
    WHERE dnstatus = 'Delivered' AND tariff > 0 AND timestamp IS NOT NULL
), f AS (
    SELECT a.country_code, a.platform, a.accountid, a.createdate, min(t.timestamp) AS first_delivered_at
    FROM active_subscriptions a LEFT JOIN att t
      ON t.country_code = a.country_code AND t.timestamp >= a.createdate
     AND CASE WHEN a.rockman_id IS NOT NULL THEN t.rockman_id = a.rockman_id
              WHEN a.country_code = 'BE' THEN t.msisdn = a.msisdn
              WHEN a.country_code = 'IQ' THEN t.msisdn = a.msisdn AND t.service_identifier2 = a.service_identifier2
              ELSE t.msisdn = a.msisdn AND t.platform = a.platform
                   AND t.service_identifier2 = a.service_identifier2 END
    GROUP BY ALL
)
SELECT *, epoch_us(first_delivered_at - createdate) / 3600000000.0 AS hours_to_first FROM f
