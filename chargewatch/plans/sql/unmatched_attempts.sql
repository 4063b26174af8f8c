-- Usage rows of the week that pair with no active subscription.
SELECT u.* FROM usage_per_user u
WHERE NOT EXISTS (
    SELECT 1 FROM active_subscriptions a
    WHERE a.country_code = u.country_code
      AND CASE WHEN a.rockman_id IS NOT NULL THEN u.rockman_id = a.rockman_id
               WHEN a.country_code = 'BE' THEN u.msisdn = a.msisdn
               WHEN a.country_code = 'IQ' THEN u.msisdn = a.msisdn
                                              AND u.service_identifier2 = a.service_identifier2
               ELSE u.msisdn = a.msisdn AND u.platform = a.platform
                    AND u.service_identifier2 = a.service_identifier2 END)
