"""Data sources and sinks: tables, staging, inline rows and incoming files."""
