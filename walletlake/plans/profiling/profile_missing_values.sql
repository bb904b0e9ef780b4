SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY missing_rows DESC, column_name)::INTEGER
    AS missing_rank
FROM (
    SELECT dataset, column_name, count(*) - count(value) AS missing_rows,
        ((100000 * missing_rows // count(*) + 5) // 10) / 100 AS missing_pct
    FROM raw_cells
    GROUP BY dataset, column_name)
WHERE missing_pct > 0
