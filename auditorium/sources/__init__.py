"""Readers that turn stored service responses into typed rows."""
