-- uses: journeys, active_deals
SELECT contact_id, contact_name, email, lead_date, is_created, is_revived, pipeline_name,
       stage_name,
       status,
       (SELECT coalesce(sum(net), 0) FROM succeeded_payments p WHERE p.contact_id = j.contact_id)
           ::DECIMAL(18, 2) AS total_payment,
       (DATE '2026-08-05' - lead_date)::INT AS age_days,
       (booking_day - lead_date)::INT AS days_to_booking,
       (show_day - lead_date)::INT AS days_to_show,
       (payment_day - lead_date)::INT AS days_to_payment
FROM journeys j LEFT JOIN active_deals USING (contact_id)
