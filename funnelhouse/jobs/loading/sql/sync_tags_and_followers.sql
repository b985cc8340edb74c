-- uses: current_contacts, current_deals, white_space
SELECT * FROM (
    SELECT 'tag' AS link, id AS parent_id, lower(trim(unnest(tags), spaces)) AS child
    FROM current_contacts, white_space
    UNION
    SELECT 'follower', id, unnest(followers) FROM current_deals
)
WHERE child <> ''
