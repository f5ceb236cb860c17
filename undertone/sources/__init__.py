"""Utilities for reading raw inputs and persisting tables to shared storage."""
