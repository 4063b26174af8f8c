-- Per country and platform: active users, billable attempts, attempts matched to active users.
WITH a AS (SELECT country_code, platform, count(*) AS n FROM active_subscriptions GROUP BY ALL),
u AS (SELECT country_code, platform, sum(total_transactions) AS t
      FROM usage_per_user WHERE platform IS NOT NULL GROUP BY ALL),
m AS (SELECT country_code, platform, sum(total_transactions) AS m FROM linked_subscriptions GROUP BY ALL),
k AS (SELECT country_code, platform FROM a UNION SELECT country_code, platform FROM u
      UNION SELECT country_code, platform FROM m)
SELECT k.country_code, k.platform,
       CAST(coalesce(a.n, 0) AS BIGINT) AS active_users,
       CAST(coalesce(u.t, 0) AS BIGINT) AS total_transactions,
       CAST(coalesce(m.m, 0) AS BIGINT) AS matched_transactions
FROM k
LEFT JOIN a ON a.country_code = k.country_code AND a.platform = k.platform
LEFT JOIN u ON u.country_code = k.country_code AND u.platform = k.platform
LEFT JOIN m ON m.country_code = k.country_code AND m.platform = k.platform
WHERE k.country_code IN (SELECT country_code FROM a)
