"""Jobs for the price history: maintenance, data quality and trends across price lists."""
