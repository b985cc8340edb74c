-- uses: consultant_matrix, campaign_performance
(SELECT 'best_show_rate' AS finding, consultant_id AS subject, show_rate AS measure,
        appointments AS support
 FROM consultant_matrix WHERE support >= 1 ORDER BY measure DESC, support DESC, subject LIMIT 1)
UNION ALL
(SELECT 'worst_show_rate', consultant_id, show_rate, appointments
 FROM consultant_matrix WHERE appointments >= 3 ORDER BY 3, 4 DESC, 2 LIMIT 1)
UNION ALL
(SELECT 'cheapest_campaign', campaign_key, cpa, booked
 FROM campaign_performance WHERE booked >= 2 ORDER BY round(cpa, 9), 4 DESC, 2 LIMIT 1)
