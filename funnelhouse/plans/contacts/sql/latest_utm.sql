-- uses: last_forms
SELECT contact_id, submission_id,
       url_source.replace('+', ' ').replace('%2B', '+') AS utm_source,
       url_medium.replace('+', ' ').replace('%2B', '+') AS utm_medium,
       if(campaign <> '', campaign, replace(url_campaign, '+', ' ')) AS utm_campaign,
       if(utm_content <> '', utm_content, replace(url_content, '+', ' ')) AS utm_content,
       nullif(session_source, '') AS session_source, nullif(event_source, '') AS event_source
FROM last_forms
