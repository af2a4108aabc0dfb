"""Continuous and incremental jobs that keep stored tables current as responses land."""
