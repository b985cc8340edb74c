-- Every landed row of the seven CRM feeds.
SELECT 'crm_contacts' AS feed, id, id AS contact_id, seq, pulled_at FROM crm_contacts
UNION ALL SELECT 'crm_opportunities', id, contact_id, seq, pulled_at FROM crm_opportunities
UNION ALL SELECT 'crm_conversations', id, contact_id, seq, pulled_at FROM crm_conversations
UNION ALL SELECT 'crm_messages', id, contact_id, seq, pulled_at FROM crm_messages
UNION ALL SELECT 'crm_appointments', id, contact_id, seq, pulled_at FROM crm_appointments
UNION ALL SELECT 'crm_payments', if(id <> '', id, alt_id), contact_id, seq,
pulled_at FROM crm_payments
UNION ALL SELECT 'crm_submissions', id, contact_id, seq, pulled_at FROM crm_submissions
