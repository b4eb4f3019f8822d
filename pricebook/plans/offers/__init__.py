"""Jobs for limited-time offers: offer table maintenance, date range analysis and pricing."""
