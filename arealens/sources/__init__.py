"""Reading tables, CSV extracts, archives and shapefiles, and writing results."""
