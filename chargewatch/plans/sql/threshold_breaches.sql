-- Users below the minimum and above the maximum expected attempts, per reported service.
SELECT country_code, platform, gateway, operator_code, service_identifier1, service_identifier2, frequency,
       TRY_CAST(trim(minimum_expected_transactions) AS DOUBLE) AS minimum,
       TRY_CAST(trim(maximum_expected_transactions) AS DOUBLE) AS maximum,
       CASE WHEN TRY_CAST(trim(minimum_expected_transactions) AS DOUBLE) IS NOT NULL THEN CAST(sum(
           CASE WHEN total_transactions < TRY_CAST(trim(minimum_expected_transactions) AS DOUBLE)
                THEN users ELSE 0 END) AS BIGINT) END AS users_below,
       CASE WHEN TRY_CAST(trim(maximum_expected_transactions) AS DOUBLE) IS NOT NULL THEN CAST(sum(
           CASE WHEN total_transactions > TRY_CAST(trim(maximum_expected_transactions) AS DOUBLE)
                THEN users ELSE 0 END) AS BIGINT) END AS users_above
FROM weekly_billing_report
GROUP BY country_code, platform, gateway, operator_code, service_identifier1, service_identifier2, frequency,
         minimum_expected_transactions, maximum_expected_transactions
