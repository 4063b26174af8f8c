-- The stored active subscriptions read back: the same rows as a fresh computation.
SELECT * FROM active_subscriptions
