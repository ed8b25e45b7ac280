"""Spark jobs for a health plan's claims, care gaps, patient documents and file uploads."""
