-- The non-empty custom fields of the current contacts.
-- uses: current_contacts
SELECT contact_id, n,
       lower(coalesce(nullif(f.field_key, ''), nullif(f.name, ''), entry.id)) AS key,
       coalesce(entry.value, entry.field_value) AS value
FROM (SELECT contact_id, unnest(custom_fields) AS entry, generate_subscripts(custom_fields, 1) AS n
      FROM current_contacts)
LEFT JOIN crm_catalog f ON f.kind = 'field' AND f.id = entry.id
WHERE coalesce(entry.value, entry.field_value) <> ''
