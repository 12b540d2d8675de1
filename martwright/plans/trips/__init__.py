"""Taxi trips: bronze, silver and gold tables, file layouts, table maintenance and analytics."""
