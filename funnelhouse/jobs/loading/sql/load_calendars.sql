WITH calendars AS (
    SELECT * FROM crm_catalog WHERE kind = 'calendar'
), texts AS (
    SELECT id, 0 AS n, name AS text FROM calendars
    UNION ALL
    SELECT m.id, n, coalesce(u.first_name, '') || ' ' || coalesce(u.last_name, '')
    FROM (SELECT id, unnest(member_ids) AS member, generate_subscripts(member_ids, 1) AS n
          FROM calendars) m
    JOIN crm_catalog u ON u.kind = 'user' AND u.id = m.member
), fits AS (
    SELECT t.id, k.id AS consultant_id, if(n = 0, 'name', 'member') AS matched_by
    FROM texts t
    JOIN crm_catalog k
      ON k.kind = 'consultant' AND k.match_text <> '' AND contains(lower(t.text), k.match_text)
    QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY n, k.id) = 1
)
SELECT id AS calendar_id, coalesce(name, '') AS calendar_name,
       coalesce(is_active, true) AS is_active, consultant_id, matched_by,
       consultant_id IS NOT NULL AS is_named_consultant
FROM calendars LEFT JOIN fits USING (id)
