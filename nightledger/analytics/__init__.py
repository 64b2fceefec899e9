"""Baseline activity metrics, graph analytics and approximate aggregates that give context to fraud findings."""
