-- uses: load_conversations
SELECT contact_id, channel
FROM load_conversations
WHERE contact_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY contact_id
    ORDER BY list_position(['Facebook', 'Instagram', 'WhatsApp', 'TikTok', 'Google Business'],
        channel)
                 NULLS LAST,
             last_message_at DESC NULLS LAST, conversation_id DESC) = 1
