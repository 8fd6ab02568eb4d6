"""Scans of landed price lines and asset-metadata files."""
