-- uses: white_space
WITH threads AS (
    SELECT *, [trim(last_message_date, spaces), trim(date_added, spaces)] AS texts
    FROM crm_conversations, white_space
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
), parsed AS (
    SELECT *,
           [CASE WHEN regexp_full_match(t, '\d+') THEN try(epoch_ms(t::BIGINT)) AT TIME ZONE 'UTC'
                 WHEN regexp_matches(t, '^\d{4}-.*:.*(Z|[+-][\d:]+)$')
                     THEN try_cast(t AS TIMESTAMPTZ)
                 WHEN regexp_matches(t, '^\d{4}-') THEN try_cast(t AS TIMESTAMP) AT TIME ZONE 'UTC'
            END FOR t IN texts] AS times,
           [CASE WHEN regexp_matches(t, 'FACEBOOK|^TYPE_FB_MESSENGER$') THEN 'Facebook'
                 WHEN contains(t, 'INSTAGRAM') THEN 'Instagram'
                 WHEN contains(t, 'WHATSAPP') THEN 'WhatsApp'
                 WHEN contains(t, 'TIKTOK') THEN 'TikTok'
                 WHEN contains(t, 'GMB') THEN 'Google Business'
                 WHEN regexp_matches(t, 'LIVE_CHAT|WEBCHAT') THEN 'Web Chat'
            END FOR t IN [upper(last_message_type), upper(conv_type)]] AS apps
    FROM threads
)
SELECT id AS conversation_id, contact_id,
       coalesce(apps[1], apps[2],
                CASE WHEN contains(upper(last_message_type), 'EMAIL') THEN 'Email'
                     WHEN regexp_matches(upper(last_message_type),
                         'SMS|CALL|PHONE|VOICEMAIL|NO_SHOW')
                         THEN 'Phone/SMS'
                     ELSE 'Other' END) AS channel,
       times[1] AS last_message_at, times[2] AS date_added
FROM parsed
