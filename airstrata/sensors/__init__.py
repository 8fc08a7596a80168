"""Schemas for sensor readings and devices, and the transformations between layers."""
