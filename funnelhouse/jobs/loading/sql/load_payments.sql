SELECT if(id <> '', id, alt_id) AS transaction_id, contact_id, amount,
       coalesce(amount_refunded, 0) AS amount_refunded, currency, status, provider, created_at,
       fulfilled_at
FROM crm_payments
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seq DESC) = 1
