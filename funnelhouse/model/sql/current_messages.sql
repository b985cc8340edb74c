SELECT *, coalesce(nullif(message_type, ''), nullif(alt_type, '')) AS type,
       coalesce(starts_with(upper(type), 'TYPE_ACTIVITY'), false) AS is_log,
       coalesce(lower(direction) = 'inbound', false) AS is_inbound,
       (date_added AT TIME ZONE 'UTC' + INTERVAL 10 HOUR)::DATE AS sent_local
FROM crm_messages
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
