"""Readers for the audit's inputs."""

from chargewatch.sources.tables import AuditInputs, read_table

__all__ = ["AuditInputs", "read_table"]
