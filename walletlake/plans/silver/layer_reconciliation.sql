SELECT delivery_date, currency,
    CASE WHEN place > 1 THEN 'SUPERSEDED'
        WHEN len(_rejection_reasons) = 0 THEN 'SILVER' ELSE 'QUARANTINE' END AS fate,
    count(*) AS row_count, count(*) - count(amount) AS no_amount_rows,
    sum(if(amount > 0, amount, 0)) AS positive_amount,
    sum(if(amount < 0, amount, 0)) AS negative_amount
FROM judged_transactions
GROUP BY ALL
