-- The source label that the CRM holds for a contact, and its campaign part.
-- uses: custom_values
SELECT contact_id, arg_max(value, n) AS stored_value,
       nullif(split_part(arg_max(value, n), ' -- ', 1), '') AS stored_campaign
FROM custom_values
WHERE contains(key, 'latest_source')
GROUP BY contact_id
