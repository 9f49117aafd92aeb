"""Baselines, forecasts and rule suggestions learned from result history or monitored data."""
