"""Readers and writers for tables, batch files, models and checkpoints."""
