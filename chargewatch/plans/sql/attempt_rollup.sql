-- Billable attempts of the week with subtotals per country and gateway and a grand total.
SELECT CAST(CASE grouping(country_code, gateway, operator_code) WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END
            AS INTEGER) AS level,
       country_code, gateway, operator_code, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE dnstatus = 'Delivered') AS BIGINT) AS delivered
FROM charge_attempts
WHERE timestamp >= TIMESTAMP '{W_START}' AND timestamp < TIMESTAMP '{W_END}' AND tariff > 0
GROUP BY ROLLUP (country_code, gateway, operator_code)
