-- uses: current_contacts
WITH RECURSIVE holders AS (
    SELECT contact_id, 'e' || lower(email) AS key FROM current_contacts WHERE is_reachable
    UNION ALL
    SELECT contact_id, 'p' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 9) AS key
    FROM current_contacts WHERE length(key) > 8
), links AS (
    SELECT a.contact_id AS a, b.contact_id AS b FROM holders a JOIN holders b USING (key)
), reach(contact_id, other) AS (
    SELECT contact_id, contact_id FROM current_contacts
    UNION
    SELECT contact_id, b FROM reach JOIN links ON a = other
)
SELECT contact_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY contact_id
