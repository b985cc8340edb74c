"""Lead cohorts, source attribution and outcomes by reporting period."""
