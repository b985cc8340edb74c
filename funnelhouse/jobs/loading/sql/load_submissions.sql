-- uses: white_space
SELECT s.id AS submission_id, s.kind, contact_id, form_id,
       CASE WHEN s.kind = 'survey' THEN k.name
            ELSE coalesce(nullif(details.facebook_form_name, ''),
                          nullif(details.last_attribution.form_name, ''),
                          nullif(trim(details.event_data.parent_name, spaces), ''),
                          if(details.product_type = 'chat-widget' OR form_id LIKE 'cwf-%',
                             'Chat Widget Form', NULL)) END AS form_name,
       created_at AS submitted_at, details.last_attribution.session_source,
       details.last_attribution.campaign, details.last_attribution.utm_content,
       details.event_data.event_source, details.event_data.referrer,
       details.event_data.page.url AS page_url,
       CASE WHEN page_url <> '' THEN coalesce(nullif(
           page_url.regexp_replace('(?s)[?#].*', '').regexp_replace('^(\w+:)?//[^/]*', '')
               .lower().rtrim('/'), ''), '/') END AS page_path
FROM crm_submissions s
LEFT JOIN crm_catalog k ON k.kind = 'survey' AND k.id = s.form_id, white_space
WHERE s.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY seq DESC) = 1
