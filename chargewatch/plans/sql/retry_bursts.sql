-- Retry bursts: a new burst starts after a gap of more than 30 minutes.
WITH a AS (
    SELECT *, lag(timestamp) OVER (
        PARTITION BY country_code, msisdn, platform, gateway, operator_code, service_identifier1, service_identifier2
        ORDER BY timestamp) AS prev
    FROM charge_attempts WHERE timestamp IS NOT NULL AND msisdn IS NOT NULL
), b AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR timestamp - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END) OVER (
        PARTITION BY country_code, msisdn, platform, gateway, operator_code, service_identifier1, service_identifier2
        ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS burst
    FROM a
)
SELECT country_code, msisdn, platform, gateway, operator_code, service_identifier1, service_identifier2,
       min(timestamp) AS burst_start, max(timestamp) AS burst_end, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE dnstatus = 'Delivered') AS BIGINT) AS delivered,
       CASE WHEN count(*) FILTER (WHERE dnstatus = 'Delivered') > 0 THEN 'delivered' ELSE 'not_delivered' END
           AS outcome
FROM b GROUP BY country_code, msisdn, platform, gateway, operator_code, service_identifier1, service_identifier2, burst
