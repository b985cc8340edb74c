-- uses: current_contacts
SELECT contact_id, source, source_class FROM current_contacts
