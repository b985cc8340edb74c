-- uses: periods=preset_periods, ad_scorecard, web_scorecard, executive_cards_by_region
SELECT split_part(p.tag, '/', 1) AS preset, split_part(p.tag, '/', 2) AS tag, since, until,
       coalesce(a.spend, 0) AS ad_spend, coalesce(a.leads, 0) AS ad_leads,
       coalesce(sessions, 0) AS sessions, coalesce(search_clicks, 0) AS search_clicks,
       c.leads, c.booked
FROM periods p
LEFT JOIN ad_scorecard a ON a.tag = p.tag AND account_label = 'All'
LEFT JOIN web_scorecard w ON w.tag = p.tag
JOIN executive_cards_by_region c ON c.tag = p.tag AND c.region = 'All'
