-- Contacts who enrolled or booked a visa consultation.
-- uses: current_deals
SELECT DISTINCT contact_id, contact_id AS client_id
FROM current_deals
WHERE is_enrolled OR pipeline_name = 'L2C-Visa' AND stage_name = 'Visa Appointment Booked'
