"""Readers and writers: captured pages, Bronze files, snapshots and published layers."""
