-- Active subscriptions paired with single billable attempts since the first week, up to the week's end.
SELECT a.country_code, a.platform, a.accountid, CAST(date_trunc('week', t.timestamp) AS DATE) AS week, t.dnstatus
FROM active_subscriptions a
JOIN (
    SELECT country_code, coalesce(rockman_id, 'Unknown') AS rockman_id, msisdn, platform,
           coalesce(service_identifier2, 'Unknown') AS service_identifier2, dnstatus, timestamp
    FROM charge_attempts
    WHERE tariff > 0 AND timestamp >= TIMESTAMP '{SPAN_FIRST} 00:00:00' AND timestamp < TIMESTAMP '{W_END}'
) t ON t.country_code = a.country_code
   AND CASE WHEN a.rockman_id IS NOT NULL THEN t.rockman_id = a.rockman_id
            WHEN a.country_code = 'BE' THEN t.msisdn = a.msisdn
            WHEN a.country_code = 'IQ' THEN t.msisdn = a.msisdn AND t.service_identifier2 = a.service_identifier2
            ELSE t.msisdn = a.msisdn AND t.platform = a.platform AND t.service_identifier2 = a.service_identifier2 END
