"""Readers for raw input data and storage for processed tables."""
