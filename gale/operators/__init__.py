"""Reusable DataFrame operators keyed by series: joins, windows, contracts, audit, periods, metrics, drift, statistics and models."""
