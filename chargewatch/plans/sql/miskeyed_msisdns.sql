-- Unmatched usage whose number is one digit away from that of a subscriber it would pair with by phone.
WITH usage AS (
    SELECT u.* FROM unmatched_attempts u
    WHERE NOT EXISTS (SELECT 1 FROM active_subscriptions a WHERE a.country_code = u.country_code AND a.msisdn = u.msisdn)
), near AS (
    SELECT DISTINCT u.*, a.msisdn AS subscriber_msisdn, length(u.msisdn) - length(a.msisdn) AS longer
    FROM usage u JOIN active_subscriptions a
      ON a.country_code = u.country_code AND a.rockman_id IS NULL
     AND (a.country_code = 'BE' OR a.service_identifier2 = u.service_identifier2)
     AND (a.country_code IN ('BE', 'IQ') OR a.platform = u.platform)
     AND abs(length(u.msisdn) - length(a.msisdn)) <= 1
     AND levenshtein(u.msisdn, a.msisdn) = 1
), placed AS (
    -- The first place where the two differ.
    SELECT *, list_min([i FOR i IN range(1, length(msisdn) + 2) IF substr(msisdn, i, 1) <> substr(subscriber_msisdn, i, 1)]) AS place
    FROM near
)
SELECT country_code, rockman_id, msisdn, gateway, operator_code, service_identifier1, service_identifier2, platform, subscriber_msisdn,
       CASE longer WHEN 0 THEN 'wrong' WHEN 1 THEN 'extra' ELSE 'missing' END AS error, total_transactions
FROM placed
WHERE (longer < 0 OR substr(msisdn, place, 1) BETWEEN '0' AND '9')
  AND (longer > 0 OR substr(subscriber_msisdn, place, 1) BETWEEN '0' AND '9')
