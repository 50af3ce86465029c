"""Readers, the fault catalog and the JSON Lines sink."""
