-- uses: matched_charges
SELECT contact_id, calendar_id, held_utc AS meeting_date, consultant_id, count(*) AS charges,
       sum(amount)::DECIMAL(18, 2) AS amount, sum(net)::DECIMAL(18, 2) AS net
FROM matched_charges
WHERE held_utc BETWEEN '2026-07-01' AND '2026-07-31'
GROUP BY ALL
