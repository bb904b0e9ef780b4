SELECT *, 100 * failed_rows <= allowed_pct * checked_rows AS passed
FROM (
    SELECT delivery_date, 'duplicate_id' AS rule_name, count(*) AS checked_rows,
        count(*) - count(DISTINCT [transaction_id]) AS failed_rows, 5::DOUBLE AS allowed_pct
    FROM wallet_transactions
    GROUP BY delivery_date
    UNION ALL
    SELECT delivery_date, 'bad_amount', count(*),
        count(*) FILTER (amount < 0 OR amount > transaction_limit_daily), 3
    FROM judged_transactions
    GROUP BY delivery_date
    UNION ALL
    SELECT delivery_date, 'malformed_sender', count(phone),
        count(*) FILTER (NOT valid_phone(phone)), 2.5
    FROM (SELECT delivery_date, strip_space(sender_msisdn) AS phone FROM wallet_transactions)
    GROUP BY delivery_date
    UNION ALL
    SELECT delivery_date, 'orphan_agent', count(agent_id),
        count(*) FILTER (list_contains(_rejection_reasons, 'AGENT_ID_ORPHELIN')), 1
    FROM judged_transactions
    GROUP BY delivery_date)
