"""Readers for the input tables and storage for the jobs' output tables."""
