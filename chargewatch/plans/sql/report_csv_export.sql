-- The written report files read back, every column as text.
SELECT country_code, platform, gateway, operator_code, service_identifier1, service_identifier2,
       CAST(frequency AS VARCHAR) AS frequency, CAST(active_users AS VARCHAR) AS active_users, handled_by,
       minimum_expected_transactions, maximum_expected_transactions, notes,
       CAST(total_transactions AS VARCHAR) AS total_transactions, CAST(users AS VARCHAR) AS users
FROM weekly_billing_report
