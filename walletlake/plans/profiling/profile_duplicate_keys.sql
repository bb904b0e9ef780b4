WITH versions AS (
    SELECT 'transactions' AS dataset, transaction_id AS id, n
    FROM (SELECT * EXCLUDE (delivery_date), count(*) AS n FROM wallet_transactions GROUP BY ALL)
    UNION ALL
    SELECT 'customers', customer_id, n
    FROM (SELECT * EXCLUDE (delivery_date), count(*) AS n FROM wallet_customers GROUP BY ALL)
    UNION ALL
    SELECT 'agents', agent_id, n
    FROM (SELECT * EXCLUDE (delivery_date), count(*) AS n FROM wallet_agents GROUP BY ALL)),
ids AS (
    SELECT dataset, id, sum(n) AS copies, sum(if(n > 1, n, 0)) AS twins, count(*) AS kinds
    FROM versions
    GROUP BY ALL)
SELECT dataset, coalesce(sum(copies), 0)::BIGINT AS row_count,
    row_count - count(copies) AS extra_rows,
    100 * extra_rows / nullif(row_count, 0) AS extra_pct,
    coalesce(sum(twins), 0)::BIGINT AS identical_rows,
    greatest(2 * extra_rows - identical_rows, 0) AS conflict_estimate,
    count(*) FILTER (kinds > 1) AS conflicting_keys
FROM (VALUES ('transactions'), ('customers'), ('agents')) datasets (dataset)
LEFT JOIN ids USING (dataset)
GROUP BY dataset
