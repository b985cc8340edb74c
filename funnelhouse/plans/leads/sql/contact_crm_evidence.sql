-- uses: contact_signals, custom_values, traffic_names
SELECT contact_id,
       if(s.channel = 'Phone/SMS', if(last_message_type = 'TYPE_SMS', 'SMS', 'Call'), s.channel)
           AS query_channel,
       coalesce(MAP {'meta_paid': 'Paid Social', 'organic_seo': 'Organic Search',
                     'website_form': 'Organic Search'}[source_class],
                earliest.source_name, latest.source_name) AS touch_source,
       coalesce(
           CASE WHEN submission_id IS NOT NULL THEN NULL
                WHEN s.channel <> 'Email' THEN if(pipeline_name IS NULL, 'Queries', NULL)
                WHEN has_appointment THEN 'Direct Bookings'
                WHEN has_paid THEN if(pipeline_name[:3] IN ('L2C', 'CLT'), 'Unknown', 'Legacy CRM')
           END,
           MAP {'Walk-in': 'Walk-in', 'Meta Ads': 'Paid Social', 'Social Media DM': 'Social media',
                'Website Form': 'Organic Search', 'Chatbot': 'Web Chat',
                'Email Marketing': 'Email'}[declared],
           if(c.source = 'Check-in App', 'Walk-in', NULL),
           MAP {'fb': 'Paid Social', 'facebook': 'Paid Social', 'ig': 'Social media',
                'instagram': 'Social media'}[lower(c.source)],
           if(pipeline_name LIKE 'Legacy%', 'Unknown', NULL),
           MAP {'SMS': 'SMS', 'Web Chat': 'Web Chat', 'Email': 'Email',
                'Call': 'Direct call'}[query_channel],
           'Unknown') AS fallback_source
FROM contact_signals s
JOIN current_contacts c USING (contact_id)
JOIN load_contacts USING (contact_id)
LEFT JOIN best_conversations USING (contact_id)
LEFT JOIN (SELECT contact_id, arg_max(value, n) AS declared FROM custom_values
           WHERE contains(key, 'lead_source') GROUP BY contact_id) USING (contact_id)
LEFT JOIN traffic_names earliest ON earliest.lowered = lower(first_source)
LEFT JOIN traffic_names latest ON latest.lowered = lower(latest_source)
