"""Turning raw retail sales exports into clean tables and sales reports with Spark."""
