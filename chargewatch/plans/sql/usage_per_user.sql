-- Billable attempts of the week per subscriber and warehouse service key.
SELECT country_code,
       coalesce(rockman_id, 'Unknown') AS rockman_id,
       msisdn, gateway, operator_code, service_identifier1,
       coalesce(service_identifier2, 'Unknown') AS service_identifier2,
       platform,
       CAST(count(*) AS BIGINT) AS total_transactions,
       CAST(sum(CASE WHEN dnstatus = 'Delivered' THEN 1 ELSE 0 END) AS BIGINT) AS delivered_transactions
FROM charge_attempts
WHERE timestamp >= TIMESTAMP '{W_START}' AND timestamp < TIMESTAMP '{W_END}' AND tariff > 0
GROUP BY ALL
