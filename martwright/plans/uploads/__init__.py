"""Jobs for uploaded CSV files of web orders, each with its own charset and delimiter."""
