-- The exported usage rows: the week's usage per subscriber.
SELECT * FROM usage_per_user
