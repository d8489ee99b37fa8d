"""Warehouse models, marts, analyses and the jobs that run them."""
