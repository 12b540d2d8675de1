"""Dimensional models, normalised models and reports built from the flat retail order export."""
