WITH header AS (SELECT list(column_name) AS column_names FROM (DESCRIBE wallet_transactions))
SELECT transaction_id, copies, len(variants) AS versions,
    list_filter(column_names, lambda column_name, i: len(
        list_filter(variants, lambda cells: cells[i] IS DISTINCT FROM variants[1][i])) > 0
    ) AS differing_columns
FROM header, (
    SELECT transaction_id, count(*) AS copies, list(DISTINCT cells) AS variants
    FROM (
        SELECT transaction_id, list_value(*COLUMNS(* EXCLUDE (delivery_date))) AS cells
        FROM wallet_transactions)
    WHERE transaction_id IS NOT NULL
    GROUP BY ALL)
WHERE len(variants) > 1
