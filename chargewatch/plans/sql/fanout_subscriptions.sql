-- Active subscriptions pairing with two or more usage rows.
SELECT country_code, platform, accountid, msisdn, rockman_id, paired_rows, total_transactions
FROM subscription_pairs WHERE paired_rows >= 2
