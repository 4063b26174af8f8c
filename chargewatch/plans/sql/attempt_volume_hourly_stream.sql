-- Attempts and deliveries per country and hour of the attempt time.
SELECT country_code, date_trunc('hour', timestamp) AS window_start, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE dnstatus = 'Delivered') AS BIGINT) AS delivered
FROM charge_attempts WHERE timestamp IS NOT NULL GROUP BY ALL
