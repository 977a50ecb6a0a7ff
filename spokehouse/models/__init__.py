"""Demand and availability models fitted on Spark."""
