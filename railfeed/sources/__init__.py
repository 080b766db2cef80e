"""Readers for feed responses, topics and stored tables."""
