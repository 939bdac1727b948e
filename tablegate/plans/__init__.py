"""End-to-end jobs that combine checks and operators and write their outputs."""
