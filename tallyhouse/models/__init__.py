"""Baseline models for auditors, each stored as a table that explains its predictions."""
