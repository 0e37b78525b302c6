"""Shared column expressions for business rules and arithmetic."""
