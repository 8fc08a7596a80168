"""Audits and reports over readings and devices."""
