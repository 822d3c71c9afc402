"""End-to-end batch jobs: each reads its input, writes its results and returns a run summary."""
