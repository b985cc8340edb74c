-- uses: white_space
SELECT id AS user_id,
       coalesce(nullif(name, ''), nullif(trim(concat_ws(' ', first_name, last_name), spaces), ''))
           AS user_name
FROM crm_catalog, white_space
WHERE kind = 'user'
