-- Per week and reported service: users never charged and their share.
SELECT week_start, country_code, platform, gateway, operator_code, service_identifier1, service_identifier2,
       frequency, active_users, users AS zero_users, users / active_users AS zero_share
FROM weekly_report_backfill WHERE total_transactions = 0
