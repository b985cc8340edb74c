"""Funnel reports: lead progression, velocity and bottlenecks."""
