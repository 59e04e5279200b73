"""Readers for tables, raw line files, record containers and replayable streams."""
