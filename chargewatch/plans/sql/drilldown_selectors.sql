-- Selectors platform TAB gateway TAB operator of MY services, resolved to MY linked rows.
WITH sel AS (
    SELECT DISTINCT platform, gateway, operator_code
    FROM service_rule_assignment WHERE country_code = 'MY'
)
SELECT s.platform || chr(9) || s.gateway || chr(9) || s.operator_code AS selector, l.*
FROM sel s JOIN linked_subscriptions l
  ON l.country_code = 'MY' AND l.platform = s.platform AND l.gateway = s.gateway
 AND l.operator_code = s.operator_code
