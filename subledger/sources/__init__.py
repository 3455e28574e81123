"""Readers for raw tables and landed archives, and storage for job outputs."""
