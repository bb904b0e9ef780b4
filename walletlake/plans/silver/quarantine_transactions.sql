SELECT * EXCLUDE (delivery_date, place)
FROM judged_transactions
WHERE place = 1 AND len(_rejection_reasons) > 0
