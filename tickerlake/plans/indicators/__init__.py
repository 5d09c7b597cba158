"""Indicator jobs and views."""
