-- Services that no rule of their country applies to.
SELECT s.country_code, s.platform, s.gateway, s.operator_code, s.service_identifier1, s.service_identifier2,
       s.frequency, s.active_users
FROM service_rule_assignment s
WHERE NOT EXISTS (
    SELECT 1 FROM rule_match_candidates c
    WHERE c.country_code = s.country_code AND c.platform = s.platform AND c.gateway = s.gateway
      AND c.operator_code = s.operator_code AND c.service_identifier1 = s.service_identifier1
      AND c.service_identifier2 = s.service_identifier2 AND c.frequency = s.frequency)
