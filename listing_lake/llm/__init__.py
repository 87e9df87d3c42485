"""Preparing crawled text as training data: scans, duplicates, decontamination, tokens."""
