"""Batch jobs that build, correct and compact stored tables."""
