"""Audits of the logs and the catalog, and reports on delivery, content and audience."""
