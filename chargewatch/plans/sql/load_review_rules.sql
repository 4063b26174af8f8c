-- The rule sheet: blank match keys become '*', blank attributes '?'.
SELECT rule_order,
       CASE WHEN country_code IS NULL OR country_code = '' THEN '*' ELSE country_code END AS country_code,
       CASE WHEN gateway IS NULL OR gateway = '' THEN '*' ELSE gateway END AS gateway,
       CASE WHEN operator_code IS NULL OR operator_code = '' THEN '*' ELSE operator_code END AS operator_code,
       CASE WHEN service_identifier1 IS NULL OR service_identifier1 = '' THEN '*' ELSE service_identifier1 END AS service_identifier1,
       CASE WHEN service_identifier2 IS NULL OR service_identifier2 = '' THEN '*' ELSE service_identifier2 END AS service_identifier2,
       CASE WHEN handled_by IS NULL OR handled_by = '' THEN '?' ELSE handled_by END AS handled_by,
       CASE WHEN minimum_expected_transactions IS NULL OR minimum_expected_transactions = '' THEN '?'
            ELSE minimum_expected_transactions END AS minimum_expected_transactions,
       CASE WHEN maximum_expected_transactions IS NULL OR maximum_expected_transactions = '' THEN '?'
            ELSE maximum_expected_transactions END AS maximum_expected_transactions,
       CASE WHEN notes IS NULL OR notes = '' THEN '?' ELSE notes END AS notes
FROM broadcast_config
