-- Subscriptions active throughout each week of the span, per country and platform.
WITH weeks AS (
    SELECT CAST(d AS DATE) AS week_start FROM generate_series(DATE '{SPAN_FIRST}', DATE '{SPAN_LAST}', INTERVAL 7 DAY) t(d)
), subs AS (SELECT * FROM sam_accounts_normalized UNION ALL SELECT * FROM mcb_subscriptions_normalized)
SELECT w.week_start, s.country_code, s.platform, CAST(count(*) AS BIGINT) AS active_users
FROM weeks w JOIN subs s
  ON s.createdate < CAST(w.week_start AS TIMESTAMP)
 AND (s.status = 'A' OR s.updatedate >= CAST(w.week_start AS TIMESTAMP) + INTERVAL 7 DAY)
GROUP BY ALL
