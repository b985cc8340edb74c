SELECT unnest(['crm_contacts', 'crm_opportunities', 'crm_conversations', 'crm_messages',
               'crm_appointments', 'crm_payments', 'crm_submissions']) AS feed
