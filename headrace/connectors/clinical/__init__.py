"""Clinical connector for FHIR R4 search bundles."""

from headrace.connectors.clinical.tables import TABLES

__all__ = ["TABLES"]
