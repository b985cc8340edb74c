-- uses: month_leads, current_appointments, succeeded_payments
SELECT l.*,
       (SELECT min(booked_local) FROM current_appointments a
        WHERE a.contact_id = l.contact_id AND is_valid) AS booking_day,
       (SELECT min(held_local) FROM current_appointments a
        WHERE a.contact_id = l.contact_id AND outcome = 'show') AS show_day,
       (SELECT min(paid_local) FROM succeeded_payments p WHERE p.contact_id = l.contact_id)
           AS payment_day
FROM month_leads l
