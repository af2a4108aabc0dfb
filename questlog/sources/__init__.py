"""Readers for landed responses and the stored, versioned tables."""
