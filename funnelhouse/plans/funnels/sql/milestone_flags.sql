-- uses: month_leads, current_deals, current_appointments, succeeded_payments
WITH deals AS (
    SELECT *, pipeline_name = 'L2C-Education' AS edu, pipeline_name = 'L2C-Visa' AS visa
    FROM current_deals
)
SELECT contact_id,
       count(*) FILTER (edu AND stage_order >= 1) > 0 AS qualified,
       count(*) FILTER (edu AND stage_order >= 4 AND stage_order <> 12) > 0 AS link_shared,
       count(*) FILTER (edu AND stage_order >= 5 AND stage_order <> 12) > 0 AS appointment_stage,
       count(*) FILTER (visa AND stage_order >= 1) > 0 AS visa_booked,
       count(*) FILTER (
           edu AND stage_name IN ('Post Consultation', 'Initial Requested', 'Initial Received',
                                  'COE Received')
           OR visa AND stage_name IN ('Post Consultation', 'Fee Requested', 'Fee Paid')) > 0
           OR EXISTS (FROM current_appointments a
                      WHERE a.contact_id = l.contact_id AND outcome = 'show') AS showed,
       count(*) FILTER (is_enrolled) > 0 AS enrolled,
       greatest(coalesce(DATE '2026-08-05' - added_utc, 0), 0)::INT AS age_days,
       (SELECT coalesce(sum(net), 0) FROM succeeded_payments p WHERE p.contact_id = l.contact_id)
           ::DECIMAL(18, 2) AS total_payment
FROM month_leads l LEFT JOIN deals USING (contact_id)
GROUP BY l.contact_id, added_utc
