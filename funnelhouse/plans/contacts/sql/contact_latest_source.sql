-- uses: load_contacts, last_submissions, last_tracked_meetings
SELECT contact_id, coalesce(label, nullif(calendar_name, ''), c.latest_source, '') AS latest_source,
       CASE WHEN label <> '' THEN 'submission' WHEN calendar_name <> '' THEN 'calendar'
            WHEN c.latest_source <> '' THEN 'attribution' ELSE 'none' END AS basis
FROM load_contacts c
LEFT JOIN last_submissions USING (contact_id)
LEFT JOIN last_tracked_meetings USING (contact_id)
