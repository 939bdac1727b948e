"""Readers for deliveries and releases, and storage for job outputs."""
