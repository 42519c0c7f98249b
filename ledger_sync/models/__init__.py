"""Deterministic models trained on the loaded documents."""
