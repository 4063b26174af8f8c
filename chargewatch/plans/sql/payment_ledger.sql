SELECT trx_id, country_code, timestamp, tariff, platform, accountid FROM credited
