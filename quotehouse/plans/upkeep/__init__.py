"""Maintenance jobs that repair, correct, downsample and export the stored history."""
