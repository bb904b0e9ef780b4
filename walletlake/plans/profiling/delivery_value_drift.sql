WITH shares AS (
    SELECT column_name, date_trunc('week', delivery_date)::DATE AS week_start, value,
        sum(count(*)) OVER (PARTITION BY column_name, week_start)::BIGINT AS size, count(*) / size AS share
    FROM wallet_transactions
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        transaction_type, currency, operator_code, country_code, transaction_status, channel, error_code))
    GROUP BY column_name, week_start, value)
SELECT column_name, week_start, max(size) AS row_count, sum(shift) / 2 AS distance,
    first(value ORDER BY shift DESC, value NULLS FIRST) AS moved_most,
    count(*) - count(size_before) AS new_values, count(*) - count(size) AS vanished_values
FROM (
    SELECT coalesce(n.column_name, b.column_name) AS column_name,
        coalesce(n.week_start, b.week_start + 7) AS week_start, coalesce(n.value, b.value) AS value,
        n.size, b.size AS size_before, abs(coalesce(n.share, 0) - coalesce(b.share, 0)) AS shift
    FROM shares n
    FULL JOIN shares b ON n.column_name = b.column_name AND n.week_start = b.week_start + 7
        AND n.value IS NOT DISTINCT FROM b.value)
GROUP BY column_name, week_start
HAVING count(size) > 0 AND count(size_before) > 0
