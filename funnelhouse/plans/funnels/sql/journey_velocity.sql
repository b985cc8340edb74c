-- uses: journeys
WITH transitions(transition, n) AS (
    VALUES ('lead_to_booked', 1), ('booked_to_showed', 2), ('showed_to_paid', 3)
)
SELECT transition, count(days[n + 1]) AS leads, leads / nullif(count(days[n]), 0) AS conversion,
       avg(days[n + 1] - days[n]) AS mean_days, median(days[n + 1] - days[n]) AS median_days
FROM transitions
LEFT JOIN (SELECT [lead_date, booking_day, show_day, payment_day] AS days FROM journeys) ON true
GROUP BY transition
