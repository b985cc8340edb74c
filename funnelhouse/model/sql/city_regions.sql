-- The region of every city text that occurs.
SELECT city,
       CASE WHEN coalesce(city, '') = '' THEN 'Unidentified'
            WHEN in_melbourne AND NOT in_sydney THEN 'Melbourne'
            WHEN in_sydney AND NOT in_melbourne THEN 'Sydney'
            ELSE 'Others' END AS region
FROM (
    SELECT city,
           regexp_matches(lower(city), 'melb|victoria|^vic$') AS in_melbourne,
           regexp_matches(lower(city), 'sydney|wales|^nsw$') AS in_sydney
    FROM (SELECT city FROM crm_contacts UNION SELECT city FROM web_reports)
)
