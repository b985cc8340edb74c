SELECT unnest(['Social media', 'Paid Social', 'Direct traffic', 'Organic Search', 'Referral',
               'Email', 'SMS', 'Direct']) AS generic
