-- The earliest sound message of each transaction.
-- uses: checked_transfer_messages
SELECT * FROM checked_transfer_messages
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrived_at, message_id) = 1
