-- One schedule per (country, service, operator item): active first, newest (NULL newest), highest id.
WITH items AS (
    SELECT s.*, unnest(string_split(coalesce(s.telco, 'Unknown'), ',')) AS item
    FROM sam_sub_schedule s
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY country_code, serviceid, item
        ORDER BY CASE WHEN status = 'A' THEN 1 ELSE 0 END DESC, updatedate DESC NULLS FIRST, scheduleid DESC
    ) AS rn
    FROM items
)
SELECT country_code,
       CAST(serviceid AS VARCHAR) AS serviceid,
       item AS operator_code,
       scheduleid,
       substr(servicegroup, 4) AS gateway,
       shortcode AS service_identifier1,
       price AS tariff,
       frequency AS billing_days,
       status AS schedule_status,
       updatedate,
       'sam' AS platform
FROM ranked WHERE rn = 1
