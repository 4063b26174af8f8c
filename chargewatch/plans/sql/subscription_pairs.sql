-- Per active subscription: number of paired usage rows and their attempt sum.
SELECT country_code, platform, accountid, msisdn, rockman_id, gateway, operator_code,
       service_identifier1, service_identifier2, frequency,
       CAST(sum(CASE WHEN paired THEN 1 ELSE 0 END) AS BIGINT) AS paired_rows,
       CAST(sum(total_transactions) AS BIGINT) AS total_transactions
FROM linked_pairs GROUP BY ALL
