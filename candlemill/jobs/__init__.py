"""Batch jobs that read and write warehouse tables. Each is safe to interrupt at any point and rerun."""
