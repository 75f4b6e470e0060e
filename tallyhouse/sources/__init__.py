"""Data sources: the export bucket, its object listing, a metadata catalog, or a folder of tables."""
