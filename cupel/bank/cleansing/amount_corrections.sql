SELECT txn_id, account_id, amount_raw, amount, meant AS corrected_amount
FROM ${silver_transactions} JOIN ${meant_amounts} USING (amount_raw)
WHERE meant IS NOT NULL AND meant IS DISTINCT FROM amount
