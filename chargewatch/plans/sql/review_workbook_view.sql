-- Reviewer layout: six keys, attributes, active users, never charged, charged at least once.
SELECT country_code, platform, gateway, operator_code, service_identifier1, service_identifier2,
       handled_by, minimum_expected_transactions, maximum_expected_transactions, notes, active_users,
       CAST(sum(CASE WHEN total_transactions = 0 THEN users ELSE 0 END) AS BIGINT) AS users_without,
       CAST(sum(CASE WHEN total_transactions > 0 THEN users ELSE 0 END) AS BIGINT) AS users_with
FROM weekly_billing_report
GROUP BY country_code, platform, gateway, operator_code, service_identifier1, service_identifier2, frequency,
         handled_by, minimum_expected_transactions, maximum_expected_transactions, notes, active_users
