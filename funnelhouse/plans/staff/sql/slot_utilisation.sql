-- uses: current_appointments, current_contacts
WITH weekdays AS (
    SELECT saturday::DATE AS week_start, saturday::DATE + n::INT AS day
    FROM generate_series(DATE '2025-10-04', DATE '2026-08-01', INTERVAL 7 DAY) AS weeks(saturday),
         generate_series(2, 6) AS offsets(n)
    WHERE day <= '2026-08-05'
), meetings AS (
    SELECT held_utc AS day, outcome = 'show' AS came,
           source_class IS NOT DISTINCT FROM 'meta_paid' AS paid
    FROM current_appointments LEFT JOIN current_contacts USING (contact_id) WHERE is_valid
), totals AS (
    SELECT week_start, count(*) FILTER (paid) AS paid_bookings,
           count(*) FILTER (paid AND came) AS paid_shows,
           count(*) FILTER (NOT paid) AS organic_bookings,
           count(*) FILTER (NOT paid AND came) AS organic_shows,
           13 * count(DISTINCT day) * (SELECT count(*) FROM crm_catalog WHERE kind = 'consultant')
               AS slots
    FROM weekdays LEFT JOIN meetings USING (day) GROUP BY week_start
)
SELECT *, greatest(slots - paid_bookings - organic_bookings, 0) AS free_slots,
       (paid_bookings + organic_bookings) / nullif(slots, 0) AS fill_rate,
       (paid_shows + organic_shows) / nullif(paid_bookings + organic_bookings, 0) AS show_rate
FROM totals
