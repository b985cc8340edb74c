-- uses: worked_deals, current_contacts, user_names
SELECT opportunity_id, d.name AS opportunity_name, contact_id, contact_name, email, phone,
       pipeline_name, stage_name, status, count(*) AS users,
       array_to_string(list_sort(list(DISTINCT coalesce(user_name, user_id))), ', ') AS worked_by
FROM worked_deals d LEFT JOIN current_contacts USING (contact_id)
LEFT JOIN user_names USING (user_id)
GROUP BY ALL
