"""The workloads' jobs: each reads its input tables and returns a result DataFrame."""
