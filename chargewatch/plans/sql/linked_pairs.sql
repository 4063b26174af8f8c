-- Active subscriptions with the usage rows they pair with; paired is false for the zero row.
SELECT a.*,
       u.country_code IS NOT NULL AS paired,
       CAST(coalesce(u.total_transactions, 0) AS BIGINT) AS total_transactions,
       CAST(coalesce(u.delivered_transactions, 0) AS BIGINT) AS delivered_transactions
FROM active_subscriptions a
LEFT JOIN usage_per_user u
       ON u.country_code = a.country_code
      AND CASE WHEN a.rockman_id IS NOT NULL THEN u.rockman_id = a.rockman_id
               WHEN a.country_code = 'BE' THEN u.msisdn = a.msisdn
               WHEN a.country_code = 'IQ' THEN u.msisdn = a.msisdn
                                              AND u.service_identifier2 = a.service_identifier2
               ELSE u.msisdn = a.msisdn AND u.platform = a.platform
                    AND u.service_identifier2 = a.service_identifier2 END
