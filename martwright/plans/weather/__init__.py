"""Jobs for countries, daily weather and tracked positions, built from raw public API responses."""
