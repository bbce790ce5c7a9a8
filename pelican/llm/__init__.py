"""Operators for preparing large text corpora: cleaning, deduplication, scoring, mixing, encoding."""
