"""Incremental model training and evaluation over ordered batches."""
