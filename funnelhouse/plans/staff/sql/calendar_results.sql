-- uses: weekday_meetings, clients, succeeded_payments
SELECT coalesce(calendar_id, '(none)') AS calendar_id, count(DISTINCT v.contact_id) AS contacts,
       count(DISTINCT client_id) AS converted, count(DISTINCT p.contact_id) AS paid_contacts,
       count(transaction_id) AS paid_count, coalesce(sum(net), 0)::DECIMAL(18, 2) AS paid_total
FROM (SELECT DISTINCT contact_id, calendar_id FROM weekday_meetings WHERE contact_id IS NOT NULL) v
LEFT JOIN clients USING (contact_id)
LEFT JOIN succeeded_payments p
  ON p.contact_id = v.contact_id AND net > 0 AND paid_utc BETWEEN '2026-07-01' AND '2026-07-31'
GROUP BY ALL
