-- uses: roster
SELECT a.*, k.name AS calendar_name, r.consultant_id, r.office, r.is_paid,
       lower(appointment_status) AS state,
       state IS DISTINCT FROM 'invalid' AS is_valid,
       coalesce(state <> 'invalid', false) AS is_tracked,
       CASE WHEN regexp_matches(state, 'showed|^show$') THEN 'show'
            WHEN regexp_matches(state, 'noshow|no-show|no show') THEN 'noshow'
            WHEN regexp_matches(state, 'cancel|invalid') THEN 'cancelled'
            ELSE 'pending' END AS outcome,
       (date_added AT TIME ZONE 'UTC')::DATE AS booked_utc,
       (date_added AT TIME ZONE 'UTC' + INTERVAL 10 HOUR)::DATE AS booked_local,
       (start_time AT TIME ZONE 'UTC')::DATE AS held_utc,
       (start_time AT TIME ZONE 'UTC' + INTERVAL 10 HOUR)::DATE AS held_local
FROM crm_appointments a
LEFT JOIN crm_catalog k ON k.kind = 'calendar' AND k.id = a.calendar_id
LEFT JOIN roster r ON r.member_id = a.calendar_id
WHERE a.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY seq DESC) = 1
