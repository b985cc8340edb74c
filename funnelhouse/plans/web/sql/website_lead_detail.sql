-- uses: website_leads, load_contacts, newest_deals, user_names
SELECT contact_id, contact_name, l.email, lead_date, page_path, referrer,
       coalesce(label, c.latest_source) AS latest_source, pipeline_name, stage_name, status,
       coalesce(of_deal.user_name, of_contact.user_name) AS owner, appointment_status, outcome,
       consultant_id, office
FROM website_leads l
JOIN load_contacts c USING (contact_id)
LEFT JOIN last_submissions USING (contact_id)
LEFT JOIN newest_deals d USING (contact_id)
LEFT JOIN user_names of_deal ON of_deal.user_id = d.assigned_to
LEFT JOIN user_names of_contact ON of_contact.user_id = l.assigned_to
