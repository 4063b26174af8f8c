-- Subscriptions ended before the week whose paired usage has delivered attempts.
WITH ended AS (
    SELECT * FROM (SELECT * FROM sam_accounts_normalized UNION ALL SELECT * FROM mcb_subscriptions_normalized)
    WHERE (status IS NULL OR status <> 'A') AND updatedate < TIMESTAMP '{W_START}'
)
SELECT e.country_code, e.platform, e.accountid, e.msisdn, e.status, e.updatedate,
       CAST(sum(u.delivered_transactions) AS BIGINT) AS delivered_transactions
FROM ended e JOIN usage_per_user u
  ON u.country_code = e.country_code
 AND CASE WHEN e.rockman_id IS NOT NULL THEN u.rockman_id = e.rockman_id
          WHEN e.country_code = 'BE' THEN u.msisdn = e.msisdn
          WHEN e.country_code = 'IQ' THEN u.msisdn = e.msisdn AND u.service_identifier2 = e.service_identifier2
          ELSE u.msisdn = e.msisdn AND u.platform = e.platform
               AND u.service_identifier2 = e.service_identifier2 END
GROUP BY ALL
HAVING sum(u.delivered_transactions) > 0
