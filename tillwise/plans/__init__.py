"""Jobs over an input folder: each reads the raw tables and returns a report."""
