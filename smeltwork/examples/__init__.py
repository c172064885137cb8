"""Standalone examples that apply each building block to a full table, for use as templates and benchmarks."""
