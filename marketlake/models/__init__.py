"""Lightweight, deterministic models trained on data from the lake."""
