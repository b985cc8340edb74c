-- uses: load_submissions
SELECT *,
       (submitted_at AT TIME ZONE 'UTC')::DATE AS sent_utc,
       (submitted_at AT TIME ZONE 'UTC' + INTERVAL 10 HOUR)::DATE AS sent_local,
       CASE WHEN campaign <> '' AND utm_content <> '' THEN campaign || ' -- ' || utm_content
            ELSE coalesce(nullif(campaign, ''), nullif(form_name, ''), nullif(session_source, ''),
                          nullif(event_source, '')) END AS label,
       NOT (kind = 'form' AND form_name IS NULL)
           AND coalesce(form_name, '') NOT LIKE 'Query Management%' AS shows_interest,
       nullif(regexp_extract(page_url, 'utm_source=([^&]+)', 1), '') AS url_source,
       nullif(regexp_extract(page_url, 'utm_medium=([^&]+)', 1), '') AS url_medium,
       nullif(regexp_extract(page_url, 'utm_campaign=([^&]+)', 1), '') AS url_campaign,
       nullif(regexp_extract(page_url, 'utm_content=([^&]+)', 1), '') AS url_content,
       url_campaign.replace('%7C', '|').replace('%2F', '/').regexp_replace('%2B|%20|\+', ' ', 'g')
           AS url_campaign_text
FROM load_submissions
