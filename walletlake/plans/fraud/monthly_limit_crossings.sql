SELECT * EXCLUDE (transaction_limit_monthly)
FROM (
    SELECT sender_msisdn, operator_code, date_trunc('month', initiated_at)::DATE AS month_start,
        transaction_id, initiated_at AS crossed_at,
        round(sum(exact) OVER so_far, 2)::DOUBLE AS total_at_crossing,
        count(*) OVER whole - count(*) OVER so_far AS later_transactions,
        round(sum(exact) OVER whole, 2)::DOUBLE AS month_total, transaction_limit_monthly
    FROM limited_spending
    WINDOW whole AS (PARTITION BY sender_msisdn, operator_code, date_trunc('month', initiated_at)),
        so_far AS (whole ORDER BY initiated_at, transaction_id))
WHERE total_at_crossing > transaction_limit_monthly
QUALIFY later_transactions
    = max(later_transactions) OVER (PARTITION BY sender_msisdn, operator_code, month_start)
