"""Demand and price models, fitted and applied as Spark jobs."""
