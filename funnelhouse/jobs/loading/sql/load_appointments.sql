-- uses: current_appointments, load_calendars
SELECT id AS appointment_id, contact_id, calendar_id, k.consultant_id, outcome, start_time,
       date_added, coalesce([x FOR x IN amounts IF x <> 0][1], 0) AS amount_paid
FROM (
    SELECT *, flatten([[p.amountpaid, p.amount_paid, p.total_amount, p.amount]
                       FOR p IN [payment_details, payment, meta.payment]]) AS amounts
    FROM current_appointments
)
LEFT JOIN load_calendars k USING (calendar_id)
