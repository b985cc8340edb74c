"""Periodic reviews, goals and forecasts."""
