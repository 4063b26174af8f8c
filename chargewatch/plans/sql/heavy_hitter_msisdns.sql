-- The twenty phone numbers with the most attempts.
WITH p AS (
    SELECT msisdn, CAST(count(*) AS BIGINT) AS attempts,
           CAST(count(*) FILTER (WHERE dnstatus = 'Delivered') AS BIGINT) AS delivered,
           CAST(count(DISTINCT country_code) AS BIGINT) AS countries
    FROM charge_attempts WHERE msisdn IS NOT NULL GROUP BY msisdn
)
SELECT CAST(row_number() OVER (ORDER BY attempts DESC, msisdn COLLATE "binary") AS INTEGER) AS rank,
       msisdn, attempts, delivered, countries
FROM p ORDER BY attempts DESC, msisdn COLLATE "binary" LIMIT 20
