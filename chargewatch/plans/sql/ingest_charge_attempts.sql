-- Attempts passing the ingest checks, with their week.
SELECT *, CAST(date_trunc('week', timestamp) AS DATE) AS week_start
FROM charge_attempts
WHERE timestamp IS NOT NULL AND msisdn IS NOT NULL AND tariff IS NOT NULL AND platform IN ('sam', 'mcb', 'yamato')
