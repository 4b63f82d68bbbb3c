"""Bronze, silver and gold tables, and yield analysis, for process-sensor data on Spark."""

__version__ = "0.1.0"
