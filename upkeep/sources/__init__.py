"""Reading, validating and writing tables, files and messages."""
