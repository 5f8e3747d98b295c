"""Readers for catalog CSV exports and relay line streams."""
