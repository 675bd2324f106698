"""Dashboard views and their underlying analytics queries."""
