"""Readers for the landed resources and the clean zone."""
