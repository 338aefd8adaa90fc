"""The individual steps of a load, each run in isolation to inspect its effect on the data."""
