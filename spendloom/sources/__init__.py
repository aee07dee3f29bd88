"""Data sources and sinks: input tables, warehouse tables and scratch storage."""
