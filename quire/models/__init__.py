"""Models that predict missing page counts, restoration needs and values for books."""
