-- uses: current_ad_leads, current_contacts
WITH leads AS (
    SELECT id AS lead_id, campaign_id, created_time,
           [f.answers[1] FOR f IN field_data IF len(f.answers) > 0 AND f.name ILIKE '%email%'][-1]
               AS email,
           [f.answers[1] FOR f IN field_data
            IF len(f.answers) > 0 AND f.name ILIKE '%phone%' AND f.name NOT ILIKE '%email%'][-1]
               AS phone,
           right(regexp_replace(phone, '[^0-9]', '', 'g'), 9) AS digits
    FROM current_ad_leads
), matches AS (
    SELECT lead_id, contact_id, 'email' AS match_method, l.email AS matched_value, campaign_id,
           created_time AS lead_created, date_added AS contact_created
    FROM leads l JOIN current_contacts c ON lower(l.email) = lower(c.email) AND l.email <> ''
    UNION ALL
    SELECT lead_id, contact_id, 'phone', l.phone, campaign_id, created_time, date_added
    FROM leads l JOIN current_contacts c
      ON digits = right(regexp_replace(c.phone, '[^0-9]', '', 'g'), 9) AND length(digits) >= 8
)
SELECT * FROM matches
QUALIFY row_number() OVER (
    PARTITION BY lead_id
    ORDER BY match_method, contact_created DESC NULLS LAST, contact_id DESC) = 1
