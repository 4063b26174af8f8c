-- Attempts failing an ingest check, with the first failed check.
SELECT * FROM (
    SELECT *, CASE WHEN timestamp IS NULL THEN 'null_timestamp'
                   WHEN msisdn IS NULL THEN 'null_msisdn'
                   WHEN tariff IS NULL THEN 'null_tariff'
                   WHEN platform IS NULL OR platform NOT IN ('sam', 'mcb', 'yamato') THEN 'bad_platform' END AS reason
    FROM charge_attempts
) WHERE reason IS NOT NULL
