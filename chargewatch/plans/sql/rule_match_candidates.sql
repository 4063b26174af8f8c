-- Every applying rule per service with its score and whether it was chosen.
WITH cand AS (
    SELECT s.country_code, s.platform, s.gateway, s.operator_code, s.service_identifier1,
           s.service_identifier2, s.frequency, r.rule_order,
           (CASE WHEN r.gateway = s.gateway THEN 1 ELSE 0 END
            + CASE WHEN r.operator_code = s.operator_code THEN 2 ELSE 0 END
            + CASE WHEN r.service_identifier1 = s.service_identifier1 THEN 4 ELSE 0 END
            + CASE WHEN r.service_identifier2 = s.service_identifier2 THEN 8 ELSE 0 END) AS score
    FROM service_rule_assignment s
    JOIN load_review_rules r
      ON r.country_code = s.country_code
     AND (r.gateway = '*' OR r.gateway = s.gateway)
     AND (r.operator_code = '*' OR r.operator_code = s.operator_code)
     AND (r.service_identifier1 = '*' OR r.service_identifier1 = s.service_identifier1)
     AND (r.service_identifier2 = '*' OR r.service_identifier2 = s.service_identifier2)
)
SELECT country_code, platform, gateway, operator_code, service_identifier1, service_identifier2, frequency,
       rule_order, CAST(score AS INTEGER) AS score,
       row_number() OVER (PARTITION BY country_code, platform, gateway, operator_code, service_identifier1,
                                       service_identifier2, frequency
                          ORDER BY score DESC, rule_order) = 1 AS chosen
FROM cand WHERE score > 0
