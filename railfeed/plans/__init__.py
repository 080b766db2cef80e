"""Composed jobs: whole feed-to-table plans built from the operators."""
