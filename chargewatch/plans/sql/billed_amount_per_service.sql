-- Delivered paid attempts and their tariff sum per week and billing-side service.
SELECT CAST(date_trunc('week', timestamp) AS DATE) AS week_start, country_code, platform, gateway, operator_code,
       service_identifier1, service_identifier2, CAST(count(*) AS BIGINT) AS delivered_attempts,
       CAST(sum(tariff) AS DECIMAL(28, 4)) AS amount
FROM charge_attempts
WHERE dnstatus = 'Delivered' AND tariff > 0 AND timestamp IS NOT NULL
GROUP BY ALL
