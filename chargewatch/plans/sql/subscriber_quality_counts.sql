-- Data-quality counts of normalized subscriber records.
SELECT country_code, platform,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE msisdn IS NULL) AS BIGINT) AS null_msisdn,
       CAST(count(*) FILTER (WHERE gateway IS NULL) AS BIGINT) AS null_gateway,
       CAST(count(*) FILTER (WHERE gateway = '') AS BIGINT) AS empty_gateway,
       CAST(count(*) FILTER (WHERE operator_code IS NULL) AS BIGINT) AS null_operator,
       CAST(count(*) FILTER (WHERE status IS NULL OR status NOT IN ('A', 'I')) AS BIGINT) AS other_status,
       CAST(count(*) FILTER (WHERE updatedate IS NULL) AS BIGINT) AS null_updatedate,
       CAST(count(*) FILTER (WHERE service_identifier2 IN ('None', 'Unknown')) AS BIGINT) AS unknown_keyword
FROM (SELECT * FROM sam_accounts_normalized UNION ALL SELECT * FROM mcb_subscriptions_normalized)
GROUP BY ALL
