-- Per country and week: billable attempts and those that arrived after the week closed.
WITH r AS (
    SELECT country_code, CAST(date_trunc('week', timestamp) AS DATE) AS week_start, received_at
    FROM charge_attempts WHERE timestamp IS NOT NULL AND tariff > 0
)
SELECT country_code, week_start, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE received_at >= CAST(week_start AS TIMESTAMP) + INTERVAL 7 DAY) AS BIGINT)
           AS late_attempts,
       count(*) FILTER (WHERE received_at >= CAST(week_start AS TIMESTAMP) + INTERVAL 7 DAY) / count(*) AS late_share
FROM r GROUP BY ALL
