"""Readers for the raw inputs and the warehouse."""
