-- uses: source_classes, city_regions, white_space
SELECT c.*, c.id AS contact_id, s.source_class, r.region,
       (date_added AT TIME ZONE 'UTC')::DATE AS added_utc,
       (date_added AT TIME ZONE 'UTC' + INTERVAL 10 HOUR)::DATE AS added_local,
       coalesce(trim(email, spaces) <> '', false) AS is_reachable,
       coalesce(lower(trim(contact_name, spaces)) IN ('insta user', 'insta ai'), false) AS is_robot
FROM crm_contacts c
JOIN source_classes s ON s.source IS NOT DISTINCT FROM c.source
JOIN city_regions r ON r.city IS NOT DISTINCT FROM c.city, white_space
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
