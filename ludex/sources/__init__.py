"""Readers and writers for the raw dumps and the served CSV copies."""
