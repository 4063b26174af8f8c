-- Linked rows of MY, platform sam, gateway TELCOBILL.
SELECT * FROM linked_subscriptions
WHERE country_code = 'MY' AND platform = 'sam' AND gateway = 'TELCOBILL'
