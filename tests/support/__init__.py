"""Synthetic releases and comparison helpers shared across tests."""
