-- uses: current_contacts, load_contacts, last_submissions, newest_deals
SELECT contact_id, c.email, c.date_added, source_class, region,
       CASE WHEN regexp_matches(lower(visa_type), '485|extension') THEN '485 / Visa Extension'
            WHEN regexp_matches(lower(visa_type), 'pr|permanent') THEN 'PR Pathway'
            WHEN regexp_matches(lower(visa_type), 'education|diploma|student')
                THEN 'Education / Diploma'
            WHEN regexp_matches(lower(visa_type), 'partner') THEN 'Partner Visa'
            WHEN visa_type IS NULL THEN 'Unspecified'
            ELSE 'Other' END AS visa_bucket,
       coalesce(label, l.latest_source) AS latest_source, pipeline_name, stage_name, status
FROM current_contacts c
JOIN load_contacts l USING (contact_id)
LEFT JOIN last_submissions USING (contact_id)
LEFT JOIN newest_deals USING (contact_id)
WHERE added_utc BETWEEN '2026-07-01' AND '2026-07-31'
