-- Every typed row with its place among the versions of its id and the rules that it breaks.
SELECT t.*, o.transaction_limit_daily,
    CASE WHEN transaction_id IS NULL THEN 1 ELSE row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY initiated_at DESC NULLS LAST, delivery_date DESC, transaction_ref,
            transaction_type, sender_msisdn, receiver_msisdn, agent_id, amount, currency, fees,
            t.operator_code, t.country_code, transaction_status, completed_at, channel,
            device_imei_hash, error_code, partner_merchant_id) END AS place,
    list_filter([
        CASE WHEN amount < 0 THEN 'MONTANT_NEGATIF' END,
        CASE WHEN amount > transaction_limit_daily THEN 'MONTANT_HORS_PLAFOND' END,
        CASE WHEN t.agent_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM wallet_agents a WHERE a.agent_id = t.agent_id)
            THEN 'AGENT_ID_ORPHELIN' END,
        CASE WHEN NOT valid_phone(sender_msisdn) THEN 'MSISDN_EMETTEUR_INVALIDE' END,
        CASE WHEN transaction_id IS NULL THEN 'CLE_NULLE' END
    ], lambda reason: reason IS NOT NULL) AS _rejection_reasons
FROM typed_transactions t
LEFT JOIN silver_operators o ON o.operator_code = t.operator_code
