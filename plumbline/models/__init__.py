"""Versioned models that derive the survey's dimensions from permit records."""
