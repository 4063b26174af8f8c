-- Active subscribers without a delivered paid attempt in the week, and the run of such weeks that it ends.
WITH per_sub AS (
    SELECT country_code, platform, accountid, max(CASE WHEN dnstatus = 'Delivered' THEN week END) AS charged
    FROM attempt_pairs GROUP BY ALL
), since AS (
    SELECT a.country_code, a.platform, a.accountid, a.msisdn,
           CAST(greatest(DATE '{SPAN_FIRST}', date_trunc('week', a.createdate) + INTERVAL 7 DAY, coalesce(s.charged + INTERVAL 7 DAY, DATE '{SPAN_FIRST}')) AS DATE) AS uncharged_since
    FROM active_subscriptions a LEFT JOIN per_sub s USING (country_code, platform, accountid)
)
SELECT s.country_code, s.platform, s.accountid, s.msisdn,
       CAST(date_diff('day', s.uncharged_since, CAST(TIMESTAMP '{W_END}' AS DATE)) // 7 AS INTEGER) AS weeks_uncharged, s.uncharged_since,
       count(p.week) AS undelivered_attempts
FROM since s LEFT JOIN attempt_pairs p
  ON p.country_code = s.country_code AND p.platform = s.platform AND p.accountid = s.accountid AND p.week >= s.uncharged_since
WHERE s.uncharged_since < TIMESTAMP '{W_END}'
GROUP BY ALL
