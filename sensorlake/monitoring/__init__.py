"""Monitoring of yield and sensor readings over time, across tools and by pass/fail result."""
