-- One row per cell of the five raw files.
SELECT 'transactions' AS dataset, column_name, value FROM wallet_transactions
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (delivery_date))))
UNION ALL
SELECT 'customers', column_name, value FROM wallet_customers
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (delivery_date))))
UNION ALL
SELECT 'agents', column_name, value FROM wallet_agents
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (delivery_date))))
UNION ALL
SELECT 'operators', column_name, value FROM wallet_operators
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (delivery_date))))
UNION ALL
SELECT 'fx_rates', column_name, value FROM fx_rates
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (delivery_date))))
