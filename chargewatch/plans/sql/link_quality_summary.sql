-- Per country: linked by id, by phone, not at all, fanned out.
SELECT country_code,
       CAST(count(*) AS BIGINT) AS active_users,
       CAST(count(*) FILTER (WHERE rockman_id IS NOT NULL) AS BIGINT) AS by_id,
       CAST(count(*) FILTER (WHERE rockman_id IS NOT NULL AND paired_rows > 0) AS BIGINT) AS id_linked,
       CAST(count(*) FILTER (WHERE rockman_id IS NULL) AS BIGINT) AS by_phone,
       CAST(count(*) FILTER (WHERE rockman_id IS NULL AND paired_rows > 0) AS BIGINT) AS phone_linked,
       CAST(count(*) FILTER (WHERE paired_rows = 0) AS BIGINT) AS unlinked,
       CAST(count(*) FILTER (WHERE paired_rows >= 2) AS BIGINT) AS fanned_out
FROM subscription_pairs GROUP BY country_code
