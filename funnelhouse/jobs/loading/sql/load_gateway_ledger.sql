-- uses: current_page_records
SELECT id AS entry_id, record ->> 'type' AS type,
       record ->> 'reporting_category' AS reporting_category,
       (coalesce((record ->> 'amount')::BIGINT, 0) * 0.01)::DECIMAL(12, 2) AS gross,
       (coalesce((record ->> 'fee')::BIGINT, 0) * 0.01)::DECIMAL(12, 2) AS fee,
       (coalesce((record ->> 'net')::BIGINT, 0) * 0.01)::DECIMAL(12, 2) AS net,
       record ->> 'currency' AS currency,
       to_timestamp((record ->> 'created')::BIGINT) AS created_at,
       record ->> 'description' AS description, record ->> 'source' AS source_id
FROM current_page_records
WHERE feed = 'balance'
