-- Subscriptions active throughout the week by the change log, with their operator at its end.
WITH alive AS (
    SELECT * FROM subscription_history WHERE status = 'A' OR (platform = 'mcb' AND status = 'active')
), then_ AS (
    SELECT e.country_code, e.platform, e.accountid, e.operator_code
    FROM alive e
    WHERE e.valid_from < TIMESTAMP '{W_END}' AND coalesce(e.valid_to >= TIMESTAMP '{W_END}', true)
      -- Every other stretch that the week needs ends where an active one begins.
      AND (e.valid_from < TIMESTAMP '{W_START}' OR (
          SELECT coalesce(sum(epoch_us(least(a.valid_to, e.valid_from) - greatest(a.valid_from, TIMESTAMP '{W_START}'))), 0)
          FROM alive a
          WHERE a.country_code = e.country_code AND a.platform = e.platform AND a.accountid = e.accountid
            AND a.valid_from < e.valid_from AND a.valid_to > TIMESTAMP '{W_START}'
      ) = epoch_us(e.valid_from - TIMESTAMP '{W_START}') AND EXISTS (
          SELECT 1 FROM alive a
          WHERE a.country_code = e.country_code AND a.platform = e.platform AND a.accountid = e.accountid
            AND a.valid_from < TIMESTAMP '{W_START}' AND a.valid_to >= TIMESTAMP '{W_START}'))
)
SELECT n.country_code, n.accountid, n.platform, n.msisdn, n.status, n.createdate, n.updatedate, n.gateway, t.operator_code,
       n.serviceid, n.service_identifier1,
       CASE WHEN n.country_code = 'MY' THEN replace(n.service_identifier2, 'ON ', '') ELSE n.service_identifier2 END AS service_identifier2,
       n.rockman_id, coalesce(p.tariff, CAST(-1 AS DECIMAL(18, 4))) AS tariff, coalesce(p.billing_days, '') AS billing_days,
       CAST(CASE WHEN p.billing_days IS NULL THEN -1 ELSE len(string_split(p.billing_days, ',')) END AS INTEGER) AS frequency
FROM (SELECT * FROM sam_accounts_normalized UNION ALL SELECT * FROM mcb_subscriptions_normalized) n
JOIN then_ t USING (country_code, platform, accountid)
LEFT JOIN picked_schedules p
       ON p.country_code = n.country_code AND p.serviceid = n.serviceid AND p.operator_code = t.operator_code
