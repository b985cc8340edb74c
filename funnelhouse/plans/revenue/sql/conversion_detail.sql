-- uses: contact_conversions, load_contacts, last_submissions, best_conversations
-- uses: last_valid_meetings, traffic_names
SELECT contact_id, conv_type, c.email, changed_date, pipeline_name, stage_name, status, calendar_id,
       calendar_name,
       coalesce(
           if(campaign <> '', 'Paid Social', NULL),
           if(event_source = 'Referral'
               AND (regexp_matches(lower(url_source), 'google|bing|chatgpt')
                                             OR regexp_matches(lower(referrer), 'google|bing')),
              'Organic Search', NULL),
           by_form.source_name,
           MAP {'Facebook': 'Paid Social', 'Instagram': 'Social media', 'WhatsApp': 'Social media',
                'TikTok': 'Social media'}[channel],
           nullif(event_source, ''),
           MAP {'meta_paid': 'Paid Social', 'organic_seo': 'Organic Search',
                'website_form': 'Organic Search'}[source_class],
           by_touch.source_name,
           'Other / Unknown') AS source,
       coalesce(nullif(campaign, ''), url_campaign_text, nullif(form_name, ''),
                nullif(regexp_extract(channel, 'Facebook|Instagram|WhatsApp|TikTok'), ''))
           AS source_detail
FROM contact_conversions
JOIN current_contacts c USING (contact_id)
JOIN load_contacts USING (contact_id)
LEFT JOIN last_submissions USING (contact_id)
LEFT JOIN best_conversations USING (contact_id)
LEFT JOIN last_valid_meetings USING (contact_id)
LEFT JOIN traffic_names by_form ON by_form.traffic = event_source
LEFT JOIN traffic_names by_touch ON by_touch.lowered = lower(first_source)
