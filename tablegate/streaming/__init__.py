"""Structured Streaming jobs that validate incoming uploads and monitor validation reports."""
