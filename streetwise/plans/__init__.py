"""Compositions of operators into the pipeline's jobs."""
