"""Ingest raw deliveries into the typed warehouse: stage, clean, validate, load and merge.

``source`` is always a folder that ``wardlight.sources.deliveries.open_deliveries`` accepts.
"""
