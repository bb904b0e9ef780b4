SELECT * EXCLUDE (extract_date, _rejection_reasons)
FROM judged_customers
WHERE extract_date IS NULL AND len(_rejection_reasons) = 0
