-- uses: campaign_crm_outcomes
SELECT campaign, spend, bookings, spend / nullif(ad_leads, 0) AS cpl,
       spend / nullif(bookings, 0) AS cost_per_booking,
       bookings / nullif(crm_leads, 0) AS booking_rate,
       CASE WHEN spend >= 50 AND bookings = 0 THEN 'Kill'
            WHEN cost_per_booking > 200 OR coalesce(booking_rate, 0) < 0.2 THEN 'Optimize'
            WHEN cpl > 0 AND cpl < 15 THEN 'Scale'
            ELSE 'Keep' END AS verdict
FROM campaign_crm_outcomes
WHERE impressions > 0
