-- uses: website_leads, newest_deals
SELECT s.submission_id, contact_id, s.kind, s.submitted_at, s.event_source, s.page_path,
       coalesce(nullif(s.form_name, ''), '(unnamed)') AS form_name,
       s.submission_id = z.submission_id AS is_latest,
       z.event_source IS NOT DISTINCT FROM 'Organic Search' AS latest_is_organic,
       pipeline_name, stage_name, status
FROM website_leads
JOIN current_submissions s USING (contact_id)
JOIN last_submissions z USING (contact_id)
LEFT JOIN newest_deals USING (contact_id)
