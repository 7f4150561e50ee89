SELECT *, sha256(json_object('1', txn_id)::VARCHAR) AS txn_sk FROM ${silver_transactions}
