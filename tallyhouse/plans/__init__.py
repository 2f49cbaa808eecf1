"""Helpers for choosing an execution plan: size estimates, sampling and materialization of intermediate results."""
