-- uses: weekday_meetings, current_contacts, clients, show_rate_benchmark, paid_consultations
WITH totals AS (
    SELECT k.id AS consultant_id, count(m.id) AS appointments,
           count(*) FILTER (state = 'showed') AS showed,
           count(*) FILTER (state = 'noshow') AS noshow,
           count(*) FILTER (calendar_name ILIKE '%online%') AS online, 299::BIGINT AS slots,
           appointments / 299 AS utilisation, showed / nullif(appointments, 0) AS show_rate,
           show_rate - (SELECT max(benchmark) FROM show_rate_benchmark) AS benchmark_gap,
           count(DISTINCT client_id) AS converted
    FROM crm_catalog k
    LEFT JOIN (FROM weekday_meetings SEMI JOIN current_contacts USING (contact_id)) m
      ON m.consultant_id = k.id
    LEFT JOIN clients USING (contact_id)
    WHERE k.kind = 'consultant'
    GROUP BY k.id
), takings AS (
    SELECT consultant_id, count(*) AS n, sum(net) AS net FROM paid_consultations GROUP BY ALL
)
SELECT totals.*, coalesce(n, 0) AS paid_count, coalesce(net, 0)::DECIMAL(18, 2) AS paid_total,
       row_number() OVER (ORDER BY round(0.6 * coalesce(show_rate, 0) + 0.4 * utilisation, 12) DESC,
                                   appointments DESC, consultant_id)::INT AS rank
FROM totals LEFT JOIN takings USING (consultant_id)
