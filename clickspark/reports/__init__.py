"""Human-readable summary reports on logs, splits and features."""
