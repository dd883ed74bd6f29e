"""End-to-end batch jobs that read from storage, write their output and report the results."""
