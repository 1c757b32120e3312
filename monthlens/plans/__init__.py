"""Composite jobs that read the raw tables of a folder and return (and write) results."""
