"""Recommenders based on star ratings and customer-by-product scores."""
