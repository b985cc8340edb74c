-- uses: current_contacts, newest_deals, user_names
SELECT nullif(contact_id, '') AS contact_id, nullif(contact_name, '') AS contact_name,
       nullif(email, '') AS email, added_local AS added_date,
       nullif(pipeline_name, '') AS pipeline_name, nullif(stage_name, '') AS stage_name,
       nullif(status, '') AS status, coalesce(of_deal.user_name, of_contact.user_name) AS owner,
       CASE WHEN regexp_matches(translate(phone, ' -', ''), '^(\+|00)92') THEN 'Pakistan'
            WHEN regexp_matches(translate(phone, ' -', ''), '^(\+|00)91') THEN 'India'
            WHEN regexp_matches(translate(phone, ' -', ''), '^(\+61|0)') THEN 'Australia'
            ELSE 'Other' END AS phone_country,
       list_max(flatten([regexp_extract_all(lower(tag), 'follow-up-(\d+)', 1)
           FOR tag IN tags])::INT[])
           AS follow_up_level
FROM current_contacts c
LEFT JOIN newest_deals d USING (contact_id)
LEFT JOIN user_names of_deal ON of_deal.user_id = d.assigned_to
LEFT JOIN user_names of_contact ON of_contact.user_id = c.assigned_to
