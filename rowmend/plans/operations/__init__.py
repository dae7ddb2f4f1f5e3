"""Operational safety for updates: quality gates, restarts, rollbacks, concurrent jobs and scheduled runs."""
