"""Batch jobs over race results, built from the operators."""
