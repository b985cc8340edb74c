-- The report month's leads with everything that the complete ladder looks at.
-- uses: periods=report_month, period_attribution, stored_sources
SELECT l.*, c.source, c.source_class,
       t.first_source, t.latest_source, t.first_medium, t.latest_medium,
       t.attribution_campaign, f.referrer, f.url_source, f.url_medium, f.url_campaign,
       v.last_message_type,
       coalesce(nullif(form_campaign, ''), url_campaign_text, stored_campaign) AS tagged_campaign,
       (SELECT arg_max(value, n) FROM custom_values x
        WHERE x.contact_id = l.contact_id AND contains(key, 'lead_source')) AS declared_source
FROM period_attribution l
JOIN current_contacts c USING (contact_id)
JOIN load_contacts t USING (contact_id)
LEFT JOIN stored_sources USING (contact_id)
LEFT JOIN best_conversations v USING (contact_id)
LEFT JOIN current_submissions f USING (submission_id)
