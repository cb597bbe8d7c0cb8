-- uses: accepted_transfers
SELECT transaction_id, * EXCLUDE (transaction_id, arrived_at, payload, reason, field_name)
FROM accepted_transfers
