-- Subscriptions active throughout the week, with the picked schedule and MY keyword clean-up.
SELECT n.country_code, n.accountid, n.platform, n.msisdn, n.status, n.createdate, n.updatedate,
       n.gateway, n.operator_code, n.serviceid, n.service_identifier1,
       CASE WHEN n.country_code = 'MY' THEN replace(n.service_identifier2, 'ON ', '')
            ELSE n.service_identifier2 END AS service_identifier2,
       n.rockman_id,
       coalesce(p.tariff, CAST(-1 AS DECIMAL(18, 4))) AS tariff,
       coalesce(p.billing_days, '') AS billing_days,
       CAST(CASE WHEN p.billing_days IS NULL THEN -1 ELSE len(string_split(p.billing_days, ',')) END AS INTEGER)
           AS frequency
FROM (SELECT * FROM sam_accounts_normalized UNION ALL SELECT * FROM mcb_subscriptions_normalized) n
LEFT JOIN picked_schedules p
       ON p.country_code = n.country_code AND p.serviceid = n.serviceid AND p.operator_code = n.operator_code
WHERE n.createdate < TIMESTAMP '{W_START}'
  AND (n.status = 'A' OR n.updatedate >= TIMESTAMP '{W_END}')
