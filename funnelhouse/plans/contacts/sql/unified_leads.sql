-- uses: month_leads, load_contacts, contact_channels, newest_deals, current_appointments
-- uses: traffic_names
WITH meetings AS (
    SELECT contact_id, bool_or(outcome = 'show') AS came FROM current_appointments
    WHERE is_tracked AND held_utc BETWEEN '2026-07-01' AND '2026-07-31' GROUP BY contact_id
)
SELECT contact_id, l.email, lead_date, kind, form_name, campaign, event_source,
       coalesce(
           if(campaign <> '' OR event_source = 'Paid Social', 'Meta Paid', NULL),
           nullif(by_form.bucket, 'Social Media'),
           if(channel = 'Facebook', 'Meta Paid', NULL),
           by_form.bucket,
           if(form_name ILIKE '%chat%', 'Chatbot', NULL),
           MAP {'meta_paid': 'Meta Paid', 'organic_seo': 'Organic / SEO',
                'website_form': 'Organic / SEO'}[source_class],
           by_touch.bucket, nullif(event_source, ''), first_source, 'Other') AS source_bucket,
       coalesce(label, t.latest_source) AS latest_source, came IS NOT NULL AS has_meeting,
       came IS TRUE AS showed, pipeline_name, stage_name, status
FROM month_leads l
JOIN load_contacts t USING (contact_id)
LEFT JOIN last_submissions USING (contact_id)
LEFT JOIN contact_channels USING (contact_id)
LEFT JOIN newest_deals USING (contact_id)
LEFT JOIN meetings USING (contact_id)
LEFT JOIN traffic_names by_form ON by_form.lowered = nullif(lower(event_source), 'paid social')
LEFT JOIN traffic_names by_touch ON by_touch.lowered = nullif(lower(first_source), 'paid social')
WHERE NOT is_robot
