-- uses: weekday_meetings, current_contacts, contact_latest_source
SELECT m.id AS appointment_id, contact_id, calendar_id, contact_name, email, appointment_status,
       outcome, start_time, m.date_added AS booked_at, amount_paid, latest_source
FROM weekday_meetings m
JOIN current_contacts USING (contact_id)
JOIN contact_latest_source USING (contact_id)
