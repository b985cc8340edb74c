-- uses: fresh_contacts, current_appointments, current_contacts, stored_sources, newest_deals
SELECT DISTINCT contact_id, coalesce(office, 'Sydney') AS office, email,
       coalesce(stored_campaign, '(no campaign)') AS campaign, pipeline_name, stage_name, status
FROM fresh_contacts
JOIN current_appointments USING (contact_id)
LEFT JOIN current_contacts USING (contact_id)
LEFT JOIN stored_sources USING (contact_id)
LEFT JOIN newest_deals USING (contact_id)
WHERE is_tracked
