"""Shop orders polled from multiple feeds: extraction, staging and sales aggregation by day, store and product."""
