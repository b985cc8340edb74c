-- uses: current_page_records
SELECT id AS charge_id, record ->> '$.metadata.contactId' AS contact_id,
       (coalesce((record ->> 'amount')::BIGINT, 0) * 0.01)::DECIMAL(12, 2) AS amount,
       (amount - coalesce((record ->> 'amount_refunded')::BIGINT, 0) * 0.01)::DECIMAL(12, 2) AS net,
       (epoch_ms((record ->> 'created')::BIGINT * 1000) + INTERVAL 10 HOUR)::DATE AS created_date
FROM current_page_records
WHERE feed = 'charges' AND (record ->> 'status') = 'succeeded' AND (record ->> 'paid') = 'true'
