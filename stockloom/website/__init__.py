"""Refresh the website's stock quantity for each item and measure its drift between refreshes."""
