"""The JSON run report and jobs that process stored reports."""
