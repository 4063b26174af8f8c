-- Phones active on both platforms in one country.
SELECT country_code, msisdn,
       CAST(count(*) FILTER (WHERE platform IN ('sam', 'yamato')) AS BIGINT) AS sam_rows,
       CAST(count(*) FILTER (WHERE platform = 'mcb') AS BIGINT) AS mcb_rows
FROM active_subscriptions WHERE msisdn IS NOT NULL
GROUP BY ALL
HAVING count(*) FILTER (WHERE platform IN ('sam', 'yamato')) > 0 AND count(*) FILTER (WHERE platform = 'mcb') > 0
