-- uses: periods=ten_day_tiers, period_attribution
SELECT p.since AS period_start, p.until AS period_end, count(contact_id) AS leads,
       count(*) FILTER (l.booked) AS booked, count(*) FILTER (l.showed) AS showed,
       avg(l.booked::INT) AS booking_rate, avg(l.showed::INT) FILTER (l.booked) AS show_rate
FROM periods p LEFT JOIN period_attribution l ON l.tag = p.tag AND is_fresh
GROUP BY ALL
