"""Batch jobs that write data: loads, derived table maintenance, change lists, audits and exports."""
