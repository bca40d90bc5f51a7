"""Data sources and sinks: landing zone inputs, warehouse tables and scratch storage."""
