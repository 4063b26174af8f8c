-- Reference ids that find no lookup row, counted per reference and id.
SELECT 'mcb_subscription.gateway_id' AS reference, CAST(NULL AS VARCHAR) AS country_code, gateway_id AS ref_id,
       CAST(count(*) AS BIGINT) AS rows
FROM mcb_subscription WHERE gateway_id IS NOT NULL AND gateway_id NOT IN (SELECT id FROM mcb_gateway) GROUP BY ALL
UNION ALL
SELECT 'mcb_subscription.operator_id', NULL, operator_id, count(*)
FROM mcb_subscription WHERE operator_id IS NOT NULL AND operator_id NOT IN (SELECT id FROM mcb_operator) GROUP BY ALL
UNION ALL
SELECT 'mcb_subscription.scenario_service_id', NULL, scenario_service_id, count(*)
FROM mcb_subscription WHERE scenario_service_id IS NOT NULL
  AND scenario_service_id NOT IN (SELECT id FROM mcb_scenario_service) GROUP BY ALL
UNION ALL
SELECT 'mcb_subscription.product_distribution_id', NULL, product_distribution_id, count(*)
FROM mcb_subscription WHERE product_distribution_id IS NOT NULL
  AND product_distribution_id NOT IN (SELECT id FROM mcb_product_distribution) GROUP BY ALL
UNION ALL
SELECT 'mcb_scenario_service.service_id', NULL, service_id, count(*)
FROM mcb_scenario_service WHERE service_id IS NOT NULL AND service_id NOT IN (SELECT id FROM mcb_service)
GROUP BY ALL
UNION ALL
SELECT 'mcb_operator.country_id', NULL, country_id, count(*)
FROM mcb_operator WHERE country_id IS NOT NULL AND country_id NOT IN (SELECT id FROM mcb_country) GROUP BY ALL
UNION ALL
SELECT 'sam_account.serviceid', a.country_code, a.serviceid, count(*)
FROM sam_account a WHERE a.serviceid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sam_service s WHERE s.country_code = a.country_code AND s.serviceid = a.serviceid)
GROUP BY ALL
