SELECT anomaly, unit, found::DOUBLE AS found, expected::DOUBLE AS expected,
    found::DOUBLE - expected::DOUBLE AS gap
FROM (
    SELECT 'duplicate_transactions' AS anomaly, 'percent' AS unit, extra_pct AS found, 5 AS expected
    FROM profile_duplicate_keys WHERE dataset = 'transactions'
    UNION ALL
    SELECT 'bad_amounts', 'percent', 100 * sum(negative_rows + over_limit_rows) / sum(row_count), 3
    FROM profile_amount_anomalies
    UNION ALL
    SELECT 'malformed_senders', 'percent', max(anomaly_pct), 2.5
    FROM profile_msisdn_formats WHERE column_name = 'sender_msisdn'
    UNION ALL
    SELECT 'orphan_agents', 'percent', 100 * coalesce(sum(row_count), 0)
        / (SELECT nullif(count(agent_id), 0) FROM wallet_transactions), 1
    FROM profile_orphan_agents
    UNION ALL
    SELECT 'bad_birth_dates', 'percent', sum(pct), 0.5 FROM profile_birth_dates WHERE is_suspicious
    UNION ALL
    SELECT 'agents_without_coordinates', 'percent',
        100 * count(*) / (SELECT nullif(count(*), 0) FROM wallet_agents), NULL
    FROM agents_missing_coordinates
    UNION ALL
    SELECT 'mirror_pairs', 'count', coalesce(sum(row_pairs), 0), 150 FROM mirror_transfers
    UNION ALL
    SELECT 'velocity_senders', 'count', count(*), 1 FROM sender_velocity WHERE is_suspicious
    UNION ALL
    SELECT 'duplicate_' || dataset, 'count', extra_rows, if(dataset = 'customers', 50, 5)
    FROM profile_duplicate_keys WHERE dataset <> 'transactions')
