-- uses: month_leads, stored_sources, newest_deals, current_appointments, month_ad_rows
WITH crm AS (
    SELECT coalesce(stored_campaign, '(no campaign)') AS campaign, count(*) AS crm_leads,
           count(*) FILTER (contact_id IN (SELECT contact_id FROM current_appointments
                                           WHERE outcome = 'show')) AS showed,
           count(*) FILTER (pipeline_name = 'L2C-Education' AND stage_order BETWEEN 5 AND 11
                            OR pipeline_name = 'L2C-Visa' AND stage_order >= 1
                            OR pipeline_name = 'CLT-Admission' AND stage_order IS NOT NULL)
               AS bookings,
           count(*) FILTER (lower(status) = 'open') AS open_count,
           count(*) FILTER (lower(status) = 'won') AS won_count,
           count(*) FILTER (lower(status) = 'lost') AS lost_count,
           count(*) FILTER (lower(status) = 'abandoned') AS abandoned_count
    FROM month_leads
    LEFT JOIN stored_sources USING (contact_id) LEFT JOIN newest_deals USING (contact_id)
    WHERE source_class = 'meta_paid' GROUP BY 1
), ads AS (
    SELECT campaign_name AS campaign, sum(spend)::DECIMAL(18, 2) AS spend,
           sum(impressions)::BIGINT AS impressions, sum(result_leads)::BIGINT AS ad_leads
    FROM month_ad_rows WHERE campaign_name IS NOT NULL GROUP BY 1
)
SELECT *, ad_leads - crm_leads AS lead_gap
FROM (SELECT campaign, coalesce(COLUMNS(* EXCLUDE (campaign)), 0) FROM crm
FULL JOIN ads USING (campaign))
