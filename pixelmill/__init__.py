"""Prepare, score, train on and evaluate large tables of labelled images with Spark."""

__version__ = "0.1.0"
