WITH described AS (
    SELECT 'stg_transactions' AS table_name, count(*) AS row_count,
        {kind: typeof(min(COLUMNS(*))), filled: count(COLUMNS(*))}
    FROM silver_transactions
    UNION ALL BY NAME
    SELECT 'stg_customers' AS table_name, count(*) AS row_count,
        {kind: typeof(min(COLUMNS(*))), filled: count(COLUMNS(*))}
    FROM silver_customers
    UNION ALL BY NAME
    SELECT 'stg_agents' AS table_name, count(*) AS row_count,
        {kind: typeof(min(COLUMNS(*))), filled: count(COLUMNS(*))}
    FROM silver_agents
    UNION ALL BY NAME
    SELECT 'stg_operators' AS table_name, count(*) AS row_count,
        {kind: typeof(min(COLUMNS(*))), filled: count(COLUMNS(*))}
    FROM silver_operators
    UNION ALL BY NAME
    SELECT 'stg_fx_rates' AS table_name, count(*) AS row_count,
        {kind: typeof(min(COLUMNS(*))), filled: count(COLUMNS(*))}
    FROM silver_fx_rates)
SELECT table_name, column_name, replace(lower(facts.kind), 'varchar', 'string') AS column_type, row_count,
    row_count - facts.filled AS null_count
FROM described
UNPIVOT (facts FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
