WITH nulls AS (
    SELECT column_name, CASE column_name
        WHEN 'receiver_msisdn' THEN kind <> 'TRANSFER'
        WHEN 'agent_id' THEN kind NOT IN ('DEPOSIT', 'WITHDRAWAL')
        WHEN 'completed_at' THEN status IN ('PENDING', 'FAILED')
        WHEN 'error_code' THEN status <> 'FAILED'
        ELSE column_name IN ('device_imei_hash', 'partner_merchant_id') END AS legitimate
    FROM (
        SELECT *, coalesce(transaction_type, '') AS kind, coalesce(transaction_status, '') AS status
        FROM wallet_transactions)
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (delivery_date, kind, status))))
    WHERE value IS NULL)
SELECT column_name, count(*) FILTER (legitimate) AS legitimate_nulls,
    count(*) FILTER (NOT legitimate) AS abnormal_nulls
FROM (DESCRIBE wallet_transactions)
LEFT JOIN nulls USING (column_name)
WHERE column_name <> 'delivery_date'
GROUP BY ALL
