SELECT transaction_id, if(len(_rejection_reasons) = 0, 'silver', 'quarantine') AS layer,
    initiated_at, amount, transaction_status, delivery_date,
    count(*) OVER (PARTITION BY transaction_id) AS rows_seen
FROM judged_transactions
WHERE transaction_id IS NOT NULL
QUALIFY place = 1
