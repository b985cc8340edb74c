-- uses: current_appointments, matched_charges
WITH takings AS (
    SELECT held_utc, consultant_id, count(DISTINCT (contact_id, calendar_id)) AS n, sum(net) AS net
    FROM matched_charges GROUP BY ALL
), meetings AS (
    SELECT held_utc, consultant_id, count(*) AS held, count(*) FILTER (outcome = 'show') AS came
    FROM current_appointments WHERE is_valid AND is_paid AND isodow(held_utc) <= 5 GROUP BY ALL
)
SELECT date_trunc('week', held_utc)::DATE - 2 AS period_start, consultant_id,
       sum(held)::BIGINT AS booked, sum(came)::BIGINT AS showed,
       coalesce(sum(n), 0)::BIGINT AS paid_count,
       coalesce(sum(net), 0)::DECIMAL(18, 2) AS paid_total
FROM meetings LEFT JOIN takings USING (held_utc, consultant_id)
WHERE held_utc BETWEEN '2025-10-04' AND '2026-08-05'
GROUP BY ALL
