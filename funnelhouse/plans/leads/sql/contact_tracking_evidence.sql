-- uses: contact_signals, stored_sources, current_ad_rows
WITH tracked AS (
    SELECT s.contact_id, nullif(f.form_name, '') AS form_name, lower(f.referrer) AS r,
           lower(f.url_source) AS u, s.channel, c.attribution_campaign,
           coalesce(nullif(form_campaign, ''), url_campaign_text, stored_campaign) AS tagged,
           [lower(form_campaign), lower(f.url_campaign), lower(c.attribution_campaign)]
               AS campaigns,
           [lower(c.first_medium), lower(c.latest_medium), lower(f.url_medium)] AS mediums
    FROM contact_signals s
    JOIN load_contacts c USING (contact_id)
    LEFT JOIN stored_sources USING (contact_id)
    LEFT JOIN current_submissions f USING (submission_id)
)
SELECT contact_id, form_name, u AS utm_source, coalesce(tagged, attribution_campaign) AS campaign,
       coalesce(regexp_replace(lower(tagged), '[^a-z0-9]', '', 'g') IN (
           SELECT regexp_replace(lower(campaign_name), '[^a-z0-9]', '', 'g')
           FROM current_ad_rows WHERE campaign_name <> ''), false) AS ran_as_ad,
       coalesce(channel = 'Facebook' OR regexp_matches(r, 'facebook|fb\.')
                OR u IN ('fb', 'facebook'), false) AS from_facebook,
       coalesce(regexp_matches(r, 'google|bing|yahoo|duckduckgo|yandex|brave|claude')
                OR regexp_full_match(u, 'google|bing|yahoo|duckduckgo|yandex|brave|claude')
                OR regexp_matches(concat(r, ' ', u), 'chatgpt|perplexity|gemini'),
                false) AS from_search,
       list_has_any([name[:3] FOR name IN campaigns], ['gmb', 'gbp'])
           OR list_has_any(mediums, ['gmb', 'gbp', 'organic']) AS is_google_organic,
       coalesce((SELECT bool_and(pipeline_name = 'Query Management') FROM current_deals d
                 WHERE d.contact_id = tracked.contact_id), false) AS is_query_only
FROM tracked
