"""Readers that turn raw records into typed DataFrames, and the matching writers."""
