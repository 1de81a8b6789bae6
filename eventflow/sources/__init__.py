"""Readers that turn raw inputs into typed tables, and the sinks that store results."""
