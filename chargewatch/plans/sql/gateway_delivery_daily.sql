-- Daily delivery outcomes per country and gateway.
SELECT country_code, gateway, CAST(timestamp AS DATE) AS day, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE dnstatus = 'Delivered') AS BIGINT) AS delivered,
       CAST(count(*) FILTER (WHERE dnstatus = 'Failed') AS BIGINT) AS failed,
       count(*) FILTER (WHERE dnstatus = 'Delivered') / count(*) AS delivery_rate
FROM charge_attempts WHERE timestamp IS NOT NULL GROUP BY ALL
