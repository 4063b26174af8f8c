-- Weekly usage per key over all rows, however late they arrived.
SELECT CAST(date_trunc('week', timestamp) AS DATE) AS week_start, country_code,
       coalesce(rockman_id, 'Unknown') AS rockman_id, msisdn, gateway, operator_code, service_identifier1,
       coalesce(service_identifier2, 'Unknown') AS service_identifier2, platform,
       CAST(count(*) AS BIGINT) AS total_transactions,
       CAST(count(*) FILTER (WHERE dnstatus = 'Delivered') AS BIGINT) AS delivered_transactions
FROM charge_attempts WHERE timestamp IS NOT NULL AND tariff > 0 GROUP BY ALL
