WITH RECURSIVE edges AS (
    SELECT sender_msisdn, receiver_msisdn,
        count(*) / sum(count(*)) OVER (PARTITION BY sender_msisdn) AS share
    FROM silver_transactions
    WHERE transaction_type = 'TRANSFER' AND transaction_status = 'SUCCESS'
        AND sender_msisdn <> receiver_msisdn
    GROUP BY sender_msisdn, receiver_msisdn),
wallets AS (
    SELECT msisdn, count(*) FILTER (NOT sends) AS payers, count(*) FILTER (sends) AS payees,
        count(*) OVER () AS n
    FROM (
        SELECT sender_msisdn AS msisdn, true AS sends FROM edges
        UNION ALL SELECT receiver_msisdn, false FROM edges)
    GROUP BY msisdn),
ranks AS (
    SELECT *, 1 / n AS score, 0 AS step FROM wallets
    UNION ALL
    SELECT msisdn, payers, payees, n,
        0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(payees = 0, score, 0)) OVER () / n),
        step + 1
    FROM ranks
    LEFT JOIN (
        SELECT receiver_msisdn, sum(score * share) AS received
        FROM ranks JOIN edges ON sender_msisdn = msisdn
        GROUP BY ALL) ON receiver_msisdn = msisdn
    WHERE step < 20)
SELECT msisdn, score, payers, payees FROM ranks WHERE step = 20
