-- uses: current_contacts, last_forms, contact_channels
SELECT contact_id,
       CASE WHEN contains(r, 'instagram') OR u IN ('ig', 'instagram') THEN 'Instagram'
            WHEN contains(r, 'linkedin') OR contains(u, 'linkedin') THEN 'LinkedIn'
            WHEN contains(r, 'tiktok') OR contains(u, 'tiktok') THEN 'TikTok'
            WHEN contains(r, 'youtube') OR contains(u, 'youtube') THEN 'YouTube'
            WHEN contains(r, 'facebook') OR contains(r, 'fb.')
              OR u IN ('fb', 'facebook', 'facebook+ad', 'meta', 'an') THEN 'Facebook / Meta'
            WHEN contains(r, 'google') OR u = 'google' THEN 'Google'
            WHEN contains(r, 'bing') THEN 'Bing'
            WHEN u = 'email' OR event_source = 'Email Marketing' THEN 'Email'
            WHEN event_source = 'Paid Social' THEN 'Meta Ads (Paid Social)'
            WHEN event_source = 'Social media' THEN 'Social (other)'
            WHEN event_source = 'Direct traffic' THEN 'Direct'
            WHEN event_source IN ('Organic Search', 'Referral', 'Direct') THEN event_source
            WHEN channel = 'Facebook' THEN 'Facebook / Meta'
            WHEN channel = 'Google Business' THEN 'Google'
            WHEN channel <> 'Other' THEN channel
            ELSE 'Other / Unknown' END AS platform
FROM current_contacts
LEFT JOIN (SELECT contact_id, event_source, lower(referrer) AS r, lower(url_source) AS u
           FROM last_forms) USING (contact_id)
LEFT JOIN contact_channels USING (contact_id)
