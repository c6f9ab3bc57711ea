"""Reading landed files and writing JSON-lines outputs and tables."""
