"""Incremental batch updates for stored counts and joins."""
