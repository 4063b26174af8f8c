-- MCB subscriptions of operators with a country, in the common schema.
WITH home AS (
    SELECT op.id AS operator_id, op.fqn, country.code AS country_code
    FROM mcb_operator op JOIN mcb_country country ON country.id = op.country_id
), offer AS (
    SELECT scenario.id AS scenario_service_id, service.name
    FROM mcb_scenario_service scenario JOIN mcb_service service ON service.id = scenario.service_id
)
SELECT country_code, CAST(subscription_id AS VARCHAR) AS accountid, 'mcb' AS platform, msisdn,
       coalesce(MAP {'active': 'A', 'inactive': 'I'}[status], status) AS status,
       create_date_time AS createdate, update_date_time AS updatedate,
       (SELECT upper(code) FROM mcb_gateway WHERE id = gateway_id) AS gateway, fqn AS operator_code,
       ifnull(CAST(scenario_service_id AS VARCHAR), '-1') AS serviceid,
       coalesce(product.product_identifier_1, offer.name, 'Unknown') AS service_identifier1,
       CASE WHEN product.product_identifier_2 <> '' THEN product.product_identifier_2 ELSE 'Unknown' END AS service_identifier2,
       rockman_id
FROM mcb_subscription
JOIN home USING (operator_id)
LEFT JOIN offer USING (scenario_service_id)
LEFT JOIN mcb_product_distribution product ON product.id = product_distribution_id
