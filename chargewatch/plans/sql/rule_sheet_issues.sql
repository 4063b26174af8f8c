-- Rule sheet problems, one row per rule and issue.
WITH r AS (
    SELECT *, TRY_CAST(trim(minimum_expected_transactions) AS DOUBLE) AS lo,
           TRY_CAST(trim(maximum_expected_transactions) AS DOUBLE) AS hi,
           count(*) OVER (PARTITION BY country_code, gateway, operator_code, service_identifier1,
                                       service_identifier2) AS same
    FROM load_review_rules
)
SELECT rule_order, country_code, handled_by, 'unreadable_minimum' AS issue FROM r
WHERE minimum_expected_transactions <> '?' AND lo IS NULL
UNION ALL SELECT rule_order, country_code, handled_by, 'unreadable_maximum' FROM r
WHERE maximum_expected_transactions <> '?' AND hi IS NULL
UNION ALL SELECT rule_order, country_code, handled_by, 'minimum_above_maximum' FROM r WHERE lo > hi
UNION ALL SELECT rule_order, country_code, handled_by, 'repeated_keys' FROM r WHERE same > 1
UNION ALL SELECT rule_order, country_code, handled_by, 'blank_country' FROM r WHERE country_code = '*'
UNION ALL SELECT rule_order, country_code, handled_by, 'all_wildcard' FROM r
WHERE gateway = '*' AND operator_code = '*' AND service_identifier1 = '*' AND service_identifier2 = '*'
