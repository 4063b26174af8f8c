-- Valid lines of each file's latest delivery.
WITH lines AS (
    SELECT line_id, file_name, CASE WHEN regexp_full_match(trx_id, '[0-9]{1,18}') THEN CAST(trx_id AS BIGINT) END AS trx_id,
           nullif(country_code, '') AS country_code, nullif(rockman_id, '') AS rockman_id, nullif(msisdn, '') AS msisdn,
           nullif(gateway, '') AS gateway, nullif(operator_code, '') AS operator_code,
           nullif(service_identifier1, '') AS service_identifier1, nullif(service_identifier2, '') AS service_identifier2,
           nullif(platform, '') AS platform, nullif(dnstatus, '') AS dnstatus,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN TRY_CAST(replace(timestamp, 'T', ' ') AS TIMESTAMP) END AS timestamp,
           CASE WHEN regexp_full_match(tariff, '-?[0-9]{1,14}([.][0-9]{1,4})?') THEN CAST(tariff AS DECIMAL(18, 4)) END AS tariff,
           landed_at AS received_at
    FROM attempt_landing l
    WHERE landed_at = (SELECT max(landed_at) FROM attempt_landing o WHERE o.file_name = l.file_name)
)
SELECT * FROM lines
WHERE trx_id IS NOT NULL AND timestamp IS NOT NULL AND tariff IS NOT NULL AND msisdn IS NOT NULL AND platform IN ('sam', 'mcb', 'yamato')
