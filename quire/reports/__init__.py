"""Reports and audits: DataFrame transformations that do not modify stored data."""
