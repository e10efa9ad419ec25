"""Shared utilities for corpus operators: array kernels and work partitioning helpers."""
