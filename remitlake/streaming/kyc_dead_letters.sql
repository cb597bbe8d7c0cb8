-- uses: checked_kyc_messages
SELECT message_id, error, if(error = 'Processing error', NULL, text) AS raw_data
FROM checked_kyc_messages
WHERE error IS NOT NULL
