-- Per country the ten reported services with the most users never charged.
WITH z AS (
    SELECT country_code, platform, gateway, operator_code, service_identifier1, service_identifier2, frequency,
           users AS zero_users, active_users
    FROM weekly_billing_report WHERE total_transactions = 0
), r AS (
    SELECT *, row_number() OVER (
        PARTITION BY country_code
        ORDER BY zero_users DESC, platform COLLATE "binary", gateway COLLATE "binary",
                 operator_code COLLATE "binary", service_identifier1 COLLATE "binary",
                 service_identifier2 COLLATE "binary", frequency) AS rnk
    FROM z
)
SELECT country_code, CAST(rnk AS INTEGER) AS rank, platform, gateway, operator_code, service_identifier1,
       service_identifier2, frequency, zero_users, active_users
FROM r WHERE rnk <= 10
