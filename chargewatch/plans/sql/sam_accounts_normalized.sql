-- SAM accounts in the common subscription schema (times moved from +08:00 to UTC).
SELECT a.country_code,
       CAST(a.accountid AS VARCHAR) AS accountid,
       CASE WHEN a.createdbyyamato = 1 THEN 'yamato' ELSE 'sam' END AS platform,
       a.mphone AS msisdn,
       a.status,
       a.createdate - INTERVAL 8 HOUR AS createdate,
       a.updatedate - INTERVAL 8 HOUR AS updatedate,
       substr(a.servicegroup, 4) AS gateway,
       a.moperator AS operator_code,
       CAST(a.serviceid AS VARCHAR) AS serviceid,
       coalesce(a.shortcode, 'None') AS service_identifier1,
       coalesce(s.smskeyword, 'None') AS service_identifier2,
       CAST(NULL AS VARCHAR) AS rockman_id
FROM sam_account a
LEFT JOIN sam_service s ON s.country_code = a.country_code AND s.serviceid = a.serviceid
