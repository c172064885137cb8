"""Batch jobs that read and write the tables of a `Namespace`. Each job is safe to rerun."""
