-- Longest stretches with an unchanged state, from the change log.
WITH final AS (
    SELECT country_code, platform, accountid, changed_at, operation <> 'delete' AS there, status, operator_code
    FROM subscription_change c
    WHERE NOT EXISTS (
        SELECT 1 FROM subscription_change o
        WHERE o.country_code = c.country_code AND o.platform = c.platform AND o.accountid = c.accountid
          AND o.changed_at = c.changed_at AND o.change_id > c.change_id)
), steps AS (
    SELECT *, lead(changed_at) OVER w AS next_at,
           coalesce(lag(there) OVER w AND lag(status) OVER w IS NOT DISTINCT FROM status
                    AND lag(operator_code) OVER w IS NOT DISTINCT FROM operator_code, false) AS goes_on
    FROM final WINDOW w AS (PARTITION BY country_code, platform, accountid ORDER BY changed_at)
), numbered AS (
    SELECT *, sum(CASE WHEN there AND goes_on THEN 0 ELSE 1 END)
              OVER (PARTITION BY country_code, platform, accountid ORDER BY changed_at) AS period
    FROM steps
)
SELECT country_code, platform, accountid, min(changed_at) AS valid_from, arg_max(struct_pack(t := next_at), changed_at).t AS valid_to,
       any_value(status) AS status, any_value(operator_code) AS operator_code
FROM numbered WHERE there GROUP BY country_code, platform, accountid, period
