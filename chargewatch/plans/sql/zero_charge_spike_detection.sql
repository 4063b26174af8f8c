-- Service-weeks whose never-charged share jumps above the previous four weeks of the same service.
WITH s AS (
    SELECT *,
           count(*) OVER w AS n,
           avg(zero_share) OVER w AS baseline_mean,
           stddev_pop(zero_share) OVER w AS baseline_std
    FROM zero_charge_trend_weekly
    WINDOW w AS (PARTITION BY country_code, platform, gateway, operator_code, service_identifier1,
                              service_identifier2, frequency
                 ORDER BY week_start RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING)
)
SELECT week_start, country_code, platform, gateway, operator_code, service_identifier1, service_identifier2,
       frequency, zero_share, baseline_mean, baseline_std
FROM s
WHERE n = 4 AND active_users >= 20 AND zero_share > baseline_mean + 3 * baseline_std
  AND zero_share > baseline_mean + 0.05
