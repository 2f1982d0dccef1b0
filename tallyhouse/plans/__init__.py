"""End-to-end batch jobs that read inputs, run operators and write the results."""
