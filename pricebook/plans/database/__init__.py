"""Jobs that maintain the history, catalog and offers in a relational database for downstream applications."""
