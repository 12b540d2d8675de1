"""Pipeline monitoring: run history, auditing and source freshness."""
