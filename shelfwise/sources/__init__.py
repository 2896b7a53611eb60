"""Readers and writers for the review, rating and recommendation tables."""
