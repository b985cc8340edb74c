-- uses: periods=month_and_prior, current_contacts, current_deals, current_appointments
WITH places AS (
    SELECT contact_id, unnest([region, 'All']) AS region FROM current_contacts
), deals AS (
    SELECT tag, region, count(*) FILTER (pipeline_name = 'L2C-Education') AS n,
           sum(monetary_value) FILTER (pipeline_name = 'L2C-Education') AS worth,
           count(*) FILTER (pipeline_name = 'L2C-Education' AND EXISTS (
               FROM current_appointments a
               WHERE a.contact_id = d.contact_id AND booked_utc BETWEEN since AND until))
                   AS bookers,
           count(DISTINCT contact_id) FILTER (is_enrolled) AS enrolled,
           count(*) FILTER (pipeline_name = 'L2C-Visa' AND stage_name = 'Visa Appointment Booked')
               AS visas
    FROM current_deals d JOIN places USING (contact_id)
    JOIN periods ON created_utc BETWEEN since AND until
    GROUP BY tag, region
), meetings AS (
    SELECT tag, region, count(*) AS held, count(*) FILTER (outcome = 'show') AS came
    FROM current_appointments JOIN places USING (contact_id)
    JOIN periods ON booked_utc BETWEEN since AND until
    WHERE is_valid AND outcome <> 'pending' AND start_time <= TIMESTAMPTZ '2026-08-05 00:00:00+00'
      AND contact_id IN (SELECT contact_id FROM current_deals WHERE pipeline_name = 'L2C-Education')
    GROUP BY tag, region
)
SELECT tag, region, coalesce(n, 0) AS leads,
       coalesce(worth, 0)::DECIMAL(18, 2) AS opportunity_value,
       coalesce(bookers, 0) AS booked, coalesce(enrolled, 0) AS coes, coalesce(visas, 0) AS voes,
       coalesce(held, 0) AS resolved, coalesce(came, 0) AS shows,
       booked / nullif(leads, 0) AS booking_rate, shows / nullif(resolved, 0) AS show_rate
FROM (SELECT tag, unnest(['Melbourne', 'Sydney', 'Others', 'Unidentified', 'All']) AS region
      FROM periods)
LEFT JOIN deals USING (tag, region) LEFT JOIN meetings USING (tag, region)
