-- uses: sheet_lines, white_space, current_contacts, newest_deals, succeeded_payments
WITH entries AS (
    SELECT file_name, n, lower(trim(cells[1], spaces)) AS email,
           trim(coalesce(cells[2], ''), spaces) AS keeper
    FROM sheet_lines, white_space WHERE feed = 'outside_list'
), listed AS (
    SELECT file_name, email, arg_min(keeper, n) AS owner,
           count(DISTINCT lower(keeper)) > 1 AS owner_conflict
    FROM entries WHERE email <> '' GROUP BY file_name, email
), people AS (
    SELECT lower(email) AS email, count(*) AS n,
           first(id ORDER BY date_added DESC NULLS LAST, id DESC) AS contact_id
    FROM current_contacts GROUP BY lower(email)
)
SELECT listed.*, coalesce(n, 0) AS matches, p.contact_id, stage_name,
       (SELECT coalesce(sum(net), 0) FROM succeeded_payments x WHERE x.contact_id = p.contact_id)
           ::DECIMAL(18, 2) AS total_payment,
       EXISTS (FROM current_deals x WHERE x.contact_id = p.contact_id AND x.is_enrolled) AS has_coe
FROM listed LEFT JOIN people p USING (email) LEFT JOIN newest_deals USING (contact_id)
