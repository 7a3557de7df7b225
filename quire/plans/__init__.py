"""Jobs that build the extracts and project lists from the catalogue dump."""
