-- The kept rows of the current customer file (null extract_date) and of each extract, with reasons.
SELECT * EXCLUDE (delivery_date, born),
    list_filter([
        CASE WHEN born IS NULL THEN 'DATE_NAISSANCE_INVALIDE' END,
        CASE WHEN born < DATE '1920-01-01' THEN 'DATE_NAISSANCE_TROP_ANCIENNE' END,
        CASE WHEN born > DATE '2026-04-01' THEN 'DATE_NAISSANCE_FUTURE' END,
        CASE WHEN customer_id IS NULL THEN 'CLE_NULLE' END
    ], lambda reason: reason IS NOT NULL) AS _rejection_reasons
FROM (
    SELECT * REPLACE (
        normal_phone(msisdn) AS msisdn,
        read_date(registration_date) AS registration_date,
        read_number(account_balance) AS account_balance),
        read_date(birth_date) AS born
    FROM (
        SELECT *, NULL::DATE AS extract_date FROM wallet_customers
        UNION ALL SELECT *, delivery_date FROM customer_extracts))
QUALIFY customer_id IS NULL OR row_number() OVER (
    PARTITION BY extract_date, customer_id
    ORDER BY registration_date DESC NULLS LAST, delivery_date DESC, msisdn, first_name, last_name,
        birth_date, kyc_level, country_code, region, customer_status, account_balance) = 1
