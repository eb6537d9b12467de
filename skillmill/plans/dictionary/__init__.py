"""Editions and hierarchy of the activity-code dictionary."""
