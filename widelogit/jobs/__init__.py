"""End-to-end batch jobs that read from storage and write their results back."""
