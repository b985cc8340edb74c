-- uses: milestone_flags, load_contacts, active_deals, user_names, roster, traffic_names
SELECT contact_id, l.email, lead_date, is_created, is_revived, source_class,
       coalesce(
           if(campaign <> '' OR session_source ILIKE 'paid social', 'Meta Paid', NULL),
           bucket,
           if(event_source ILIKE 'email marketing', 'Email Marketing', NULL),
           if(kind = 'survey' AND form_name IS NOT NULL, 'Survey', NULL),
           nullif(event_source, ''),
           MAP {'meta_paid': 'Meta Paid', 'organic_seo': 'Organic / SEO',
                'website_form': 'Website Form'}[source_class],
           MAP {'referral': 'Referral', 'social media': 'Social Media', 'direct traffic': 'Direct',
                'crm ui': 'CRM / Manual'}[lower(first_source)],
           'Other') AS source_bucket,
       label AS submission_label, coalesce(user_name, '(unassigned)') AS owner_name,
       if(user_id IS NULL, 'Unassigned', coalesce(r.office, 'Sydney')) AS office,
       qualified, link_shared, appointment_stage, visa_booked, showed, enrolled,
       pipeline_name, stage_name, status,
       greatest(updated_utc - created_utc, 0)::INT AS days_to_stage, age_days, total_payment
FROM month_leads l
JOIN milestone_flags USING (contact_id)
JOIN load_contacts USING (contact_id)
LEFT JOIN last_submissions USING (contact_id)
LEFT JOIN active_deals USING (contact_id)
LEFT JOIN user_names ON user_id = l.assigned_to
LEFT JOIN roster r ON member_id = l.assigned_to
LEFT JOIN traffic_names ON lowered = lower(event_source)
