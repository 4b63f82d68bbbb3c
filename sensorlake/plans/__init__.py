"""The bronze, silver and gold stages, and the jobs that refresh their tables."""
