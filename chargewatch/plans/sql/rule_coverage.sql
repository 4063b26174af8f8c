-- Per rule: services it applies to and services it wins.
SELECT r.rule_order, r.country_code, r.handled_by,
       CAST(count(c.rule_order) AS BIGINT) AS applies_to,
       CAST(count(*) FILTER (WHERE c.chosen) AS BIGINT) AS wins
FROM load_review_rules r LEFT JOIN rule_match_candidates c ON c.rule_order = r.rule_order
 AND NOT (r.gateway = '*' AND r.operator_code = '*' AND r.service_identifier1 = '*' AND r.service_identifier2 = '*')
GROUP BY r.rule_order, r.country_code, r.handled_by
