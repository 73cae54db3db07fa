"""Readers for the five workspace system tables and writers for snapshots."""
