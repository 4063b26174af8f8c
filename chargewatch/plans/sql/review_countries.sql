-- Countries named in the rule sheet.
SELECT DISTINCT country_code FROM load_review_rules
