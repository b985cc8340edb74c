"""Data quality jobs: CRM writeback, record refetch lists and the warehouse audit."""
