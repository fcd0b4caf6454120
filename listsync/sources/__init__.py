"""Readers, declared schemas, run settings, staging checks and the list store."""
