"""Reusable DataFrame transformations shared by the jobs, streams and analyses."""
