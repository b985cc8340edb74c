-- The leads of each row of `periods`.
-- uses: contact_signals, current_contacts, current_appointments
WITH bookings AS (
    SELECT tag, contact_id, booked_local, calendar_id, outcome, start_time, id AS appointment_id
    FROM current_appointments, periods
    WHERE is_valid
    QUALIFY row_number() OVER (
        PARTITION BY tag, contact_id
        ORDER BY coalesce(booked_local BETWEEN since AND until, false) DESC,
                 date_added DESC NULLS LAST, id DESC) = 1
), dated AS (
    SELECT p.*, c.contact_id, added_local, b.* EXCLUDE (tag, contact_id),
           (submitted_at AT TIME ZONE 'UTC' + INTERVAL 10 HOUR)::DATE AS sent_local,
           [d FOR d IN [added_local, sent_local, booked_local] IF d BETWEEN since AND until][1]
               AS lead_date
    FROM current_contacts c
    JOIN contact_signals s USING (contact_id)
    JOIN periods p ON NOT is_robot
    LEFT JOIN bookings b ON b.tag = p.tag AND b.contact_id = c.contact_id
)
SELECT tag, since, contact_id, lead_date,
       coalesce(added_local BETWEEN since AND until, false) AS is_created,
       coalesce(sent_local BETWEEN since AND until, false) AND coalesce(added_local < since, true)
           AS is_revived,
       coalesce(booked_local >= lead_date, false) AS booked,
       if(booked, booked_local, NULL) AS booked_date,
       if(booked, dated.calendar_id, NULL) AS calendar_id,
       booked AND outcome = 'show' AS showed,
       booked AND outcome = 'pending'
           AND coalesce(start_time > TIMESTAMPTZ '2026-08-05 00:00:00+00', false) AS upcoming,
       coalesce(booked_local BETWEEN since AND until, false) AS booked_in_range, appointment_id
FROM dated
WHERE lead_date IS NOT NULL
