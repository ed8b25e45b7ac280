"""Bulk request processing and duplicate detection for patient documents."""
