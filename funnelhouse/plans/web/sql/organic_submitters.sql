-- uses: last_submissions
SELECT contact_id, submitted_at, kind, form_name, page_url, page_path, referrer
FROM last_submissions
WHERE event_source = 'Organic Search'
