"""Batch jobs that read their input once, write their output and report rejected records."""
