-- Ids shared by two or more active subscriptions of a country.
SELECT country_code, rockman_id, CAST(count(*) AS BIGINT) AS subscriptions,
       list_sort(list(accountid)) AS accountids
FROM active_subscriptions WHERE rockman_id IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
