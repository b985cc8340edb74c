"""Reports on ad delivery and the CRM outcomes of ad-generated leads."""
