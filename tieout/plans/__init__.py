"""Jobs: operators composed over a folder of delivered source tables."""
