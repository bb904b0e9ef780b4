SELECT customer_id, msisdn, kyc_level, customer_status, account_balance, region, valid_from, valid_to
FROM customer_snapshot
