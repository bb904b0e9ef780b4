SELECT * EXCLUDE (delivery_date, transaction_limit_daily, place, _rejection_reasons)
FROM judged_transactions
WHERE place = 1 AND len(_rejection_reasons) = 0
