-- Active subscribers paired with week attempts charged at another price than their schedule's.
WITH att AS (
    SELECT country_code, coalesce(rockman_id, 'Unknown') AS rockman_id, msisdn, platform,
           coalesce(service_identifier2, 'Unknown') AS service_identifier2, tariff
    FROM charge_attempts
    WHERE timestamp >= TIMESTAMP '{W_START}' AND timestamp < TIMESTAMP '{W_END}' AND tariff > 0
), p AS (
    SELECT a.country_code, a.platform, a.accountid, a.tariff AS expected_tariff, t.tariff AS charged
    FROM active_subscriptions a JOIN att t
      ON t.country_code = a.country_code
     AND CASE WHEN a.rockman_id IS NOT NULL THEN t.rockman_id = a.rockman_id
              WHEN a.country_code = 'BE' THEN t.msisdn = a.msisdn
              WHEN a.country_code = 'IQ' THEN t.msisdn = a.msisdn AND t.service_identifier2 = a.service_identifier2
              ELSE t.msisdn = a.msisdn AND t.platform = a.platform
                   AND t.service_identifier2 = a.service_identifier2 END
    WHERE a.tariff <> -1 AND t.tariff <> a.tariff
)
SELECT country_code, platform, accountid, any_value(expected_tariff) AS expected_tariff,
       CAST(count(*) AS BIGINT) AS mismatched_attempts, list_sort(list(DISTINCT charged)) AS charged_tariffs
FROM p GROUP BY country_code, platform, accountid
