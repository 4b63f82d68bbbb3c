"""Distributed operators shared by the pipeline stages and analyses."""
