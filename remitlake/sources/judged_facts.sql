-- The fact rows with a conclusive review, and whether the latest one found fraud.
SELECT f.*, verdict = 'FRAUD' AS fraud
FROM transaction_fact f JOIN fraud_reviews USING (transaction_sk)
WHERE verdict IN ('FRAUD', 'LEGIT')
QUALIFY row_number() OVER (PARTITION BY transaction_sk
                           ORDER BY reviewed_at DESC, review_id DESC) = 1
