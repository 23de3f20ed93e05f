"""Resumable batch jobs that execute plans and write the results to the given paths."""
