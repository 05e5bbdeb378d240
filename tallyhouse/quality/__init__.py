"""Declarative expectations, the quality gate that evaluates them, and diagnostics for failed checks."""
