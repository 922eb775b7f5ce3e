"""Fitting, storing, applying and evaluating attribution models."""
