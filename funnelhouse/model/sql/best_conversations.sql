-- Each contact's thread on the most telling social channel, else its latest.
-- uses: load_conversations
SELECT v.contact_id, v.channel, raw.last_message_type
FROM load_conversations v
JOIN crm_conversations raw ON raw.id = v.conversation_id
QUALIFY row_number() OVER (
    PARTITION BY v.contact_id
    ORDER BY list_position(['Facebook', 'Instagram', 'WhatsApp', 'TikTok'], channel) NULLS LAST,
             last_message_at DESC NULLS LAST, conversation_id DESC, seq DESC) = 1
