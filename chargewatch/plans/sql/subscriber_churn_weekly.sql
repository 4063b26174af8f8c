-- Subscriptions started and ended in each week of the span.
WITH weeks AS (
    SELECT CAST(d AS DATE) AS week_start FROM generate_series(DATE '{SPAN_FIRST}', DATE '{SPAN_LAST}', INTERVAL 7 DAY) t(d)
), subs AS (SELECT * FROM sam_accounts_normalized UNION ALL SELECT * FROM mcb_subscriptions_normalized),
c AS (
    SELECT w.week_start, s.country_code, s.platform,
           count(*) FILTER (WHERE s.createdate >= CAST(w.week_start AS TIMESTAMP)
                              AND s.createdate < CAST(w.week_start AS TIMESTAMP) + INTERVAL 7 DAY) AS started,
           count(*) FILTER (WHERE s.status = 'I' AND s.updatedate >= CAST(w.week_start AS TIMESTAMP)
                              AND s.updatedate < CAST(w.week_start AS TIMESTAMP) + INTERVAL 7 DAY) AS ended
    FROM weeks w CROSS JOIN subs s GROUP BY ALL
)
SELECT week_start, country_code, platform, CAST(started AS BIGINT) AS started, CAST(ended AS BIGINT) AS ended
FROM c WHERE started > 0 OR ended > 0
