-- The leads of each row of `periods`, with their signals and source.
-- uses: period_cohorts
SELECT l.*, s.* EXCLUDE (contact_id), c.email,
       coalesce(regexp_matches(lower(campaign), '^(gmb|gbp)'), false) AS is_listing,
       CASE WHEN stage_name = 'Junk Leads' THEN 'No Activity'
            WHEN form_source = 'Paid Social'
              OR form_campaign <> '' AND NOT regexp_matches(lower(form_campaign), '^(gmb|gbp)')
                THEN 'Paid Social'
            WHEN submission_id IS NULL AND NOT has_appointment AND pipeline_name IS NULL
             AND NOT has_paid AND NOT is_listing
             AND source_class NOT IN ('meta_paid', 'organic_seo', 'website_form')
                THEN if(channel <> 'Email', 'Queries', if(is_created, 'Unknown', 'No Activity'))
            WHEN channel = 'Facebook' AND email <> '' THEN 'Paid Social'
            WHEN is_listing THEN 'Organic Search'
            WHEN form_source = 'Direct traffic' THEN 'Direct'
            WHEN form_source <> '' THEN form_source
            WHEN walked_in THEN 'Walk-in'
            WHEN channel IN ('Instagram', 'WhatsApp', 'TikTok') AND email <> '' THEN 'Social media'
            WHEN source_class = 'meta_paid' THEN 'Paid Social'
            WHEN source_class IN ('organic_seo', 'website_form') THEN 'Organic Search'
            WHEN first_deal < since THEN 'Returning Client'
            ELSE 'Unknown' END AS lead_source,
       CASE WHEN lead_source = 'Paid Social' THEN 'Paid Leads'
            WHEN lead_source = 'Social media' THEN 'Social Media'
            WHEN lead_source = 'Referral' THEN 'Referrals'
            WHEN lead_source IN ('Organic Search', 'Walk-in', 'Direct') THEN lead_source
            ELSE 'Others' END AS source_group,
       lead_source NOT IN ('No Activity', 'Queries') AS is_real,
       is_real AND is_reachable AND (is_created OR is_revived) AS is_fresh, first_deal
FROM period_cohorts l
JOIN contact_signals s USING (contact_id)
JOIN current_contacts c USING (contact_id)
LEFT JOIN (SELECT contact_id, min(created_local) AS first_deal FROM current_deals GROUP BY ALL)
    USING (contact_id)
