"""Operational and customer reports."""
