-- Each distinct payment with the subscription it is credited to: of those that pair with it, the last to sign up before it.
WITH paid AS (
    SELECT row_number() OVER () AS payment, * FROM (
        SELECT DISTINCT * FROM charge_attempts WHERE dnstatus = 'Delivered' AND tariff > 0 AND timestamp IS NOT NULL)
), subs AS (
    SELECT * REPLACE (CASE WHEN country_code = 'MY' THEN replace(service_identifier2, 'ON ', '') ELSE service_identifier2 END AS service_identifier2)
    FROM (SELECT * FROM sam_accounts_normalized UNION ALL SELECT * FROM mcb_subscriptions_normalized)
), met AS (
    SELECT p.payment, s.platform, s.accountid, s.createdate,
           row_number() OVER (PARTITION BY p.payment ORDER BY s.createdate DESC, s.accountid, s.platform) AS place
    FROM paid p JOIN subs s ON s.country_code = p.country_code AND s.createdate <= p.timestamp
     AND CASE WHEN s.rockman_id IS NOT NULL THEN p.rockman_id = s.rockman_id
              WHEN s.country_code = 'BE' THEN p.msisdn = s.msisdn
              WHEN s.country_code = 'IQ' THEN p.msisdn = s.msisdn AND coalesce(p.service_identifier2, 'Unknown') = s.service_identifier2
              ELSE p.msisdn = s.msisdn AND p.platform = s.platform
                   AND coalesce(p.service_identifier2, 'Unknown') = s.service_identifier2 END
)
SELECT p.trx_id, p.country_code, p.timestamp, p.tariff, m.platform, m.accountid, m.createdate
FROM paid p LEFT JOIN met m ON m.payment = p.payment AND m.place = 1
