-- Payers and money per sign-up week and week of the subscription.
WITH sizes AS (
    SELECT country_code, platform, CAST(date_trunc('week', createdate) AS DATE) AS signup_week, count(*) AS subscribers
    FROM (SELECT * FROM sam_accounts_normalized UNION ALL SELECT * FROM mcb_subscriptions_normalized)
    WHERE createdate >= TIMESTAMP '{SPAN_FIRST} 00:00:00' GROUP BY ALL
), weeks AS (
    SELECT s.*, CAST(k.k AS INTEGER) AS life_week FROM sizes s, range(12) k(k)
    WHERE s.signup_week + CAST(7 * (k.k + 2) AS INTEGER) <= DATE '{SPAN_LAST}' + 7
), made AS (
    SELECT country_code, platform, CAST(date_trunc('week', createdate) AS DATE) AS signup_week,
           CAST(epoch_us(timestamp - createdate) // 604800000000 AS INTEGER) AS life_week, accountid, tariff
    FROM credited WHERE accountid IS NOT NULL
)
SELECT w.country_code, w.platform, w.signup_week, w.life_week, w.subscribers, count(DISTINCT m.accountid) AS payers,
       CAST(coalesce(sum(m.tariff), 0) AS DECIMAL(28, 4)) AS amount
FROM weeks w LEFT JOIN made m USING (country_code, platform, signup_week, life_week)
GROUP BY ALL
