"""Jobs for the current catalog: merging price lists, applying offer savings and reporting."""
