-- uses: weekday_meetings, current_contacts
SELECT coalesce(calendar_id, '(none)') AS calendar_id, held_utc AS meeting_date,
       count(*) AS appointments, count(*) FILTER (state = 'confirmed') AS confirmed,
       count(*) FILTER (state = 'showed') AS showed, count(*) FILTER (state = 'noshow') AS noshow,
       count(*) FILTER (state = 'cancelled') AS cancelled,
       count(*) FILTER (amount_paid > 0) AS paid_count,
       sum(amount_paid)::DECIMAL(18, 2) AS paid_total
FROM weekday_meetings SEMI JOIN current_contacts USING (contact_id)
GROUP BY ALL
