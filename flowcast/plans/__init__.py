"""The traffic jobs, composed from sources, operators and models."""
