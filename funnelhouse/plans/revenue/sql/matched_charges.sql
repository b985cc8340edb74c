-- Each charge with its nearest paid appointment, if that is a first meeting on a weekday.
-- uses: load_gateway_charges, current_appointments
SELECT *
FROM load_gateway_charges JOIN current_appointments USING (contact_id)
WHERE net > 0 AND created_date IS NOT NULL AND is_valid AND is_paid
QUALIFY row_number() OVER (
        PARTITION BY charge_id ORDER BY abs(booked_utc - created_date) NULLS LAST, date_added,
        id) = 1
    AND NOT regexp_matches(lower(coalesce(title, '')), 'follow[- ]?up') AND isodow(held_utc) <= 5
