SELECT row_number() OVER (ORDER BY operator_code) AS operator_key, * FROM silver_operators
