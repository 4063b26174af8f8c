-- Payments of the running week's first four days against the same days of the four weeks before.
WITH paid AS (
    SELECT country_code, gateway, operator_code, timestamp, tariff FROM (
        SELECT country_code, gateway, operator_code, timestamp, tariff, dnstatus FROM charge_attempts
        UNION ALL SELECT country_code, gateway, operator_code, timestamp, tariff, dnstatus FROM landed_attempts)
    WHERE dnstatus = 'Delivered' AND tariff > 0 AND timestamp >= TIMESTAMP '2024-03-04 00:00:00'
      AND timestamp < TIMESTAMP '2024-04-05 00:00:00' AND isodow(timestamp) <= 4
), sums AS (
    SELECT country_code, gateway, operator_code, count(*) FILTER (timestamp >= TIMESTAMP '2024-04-01 00:00:00') AS payments,
           CAST(coalesce(sum(tariff) FILTER (timestamp >= TIMESTAMP '2024-04-01 00:00:00'), 0) AS DECIMAL(28, 4)) AS amount,
           count(*) FILTER (timestamp < TIMESTAMP '2024-04-01 00:00:00') / 4.0::DOUBLE AS usual_payments,
           CAST(coalesce(sum(tariff) FILTER (timestamp < TIMESTAMP '2024-04-01 00:00:00'), 0) AS DOUBLE) / 4 AS usual_amount
    FROM paid GROUP BY ALL
)
SELECT *, CASE WHEN usual_payments > 0 THEN payments / usual_payments END AS share FROM sums
