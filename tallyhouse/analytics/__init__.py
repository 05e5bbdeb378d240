"""Spend reports, audit tests and entity resolution over current payments."""
