"""DataFrame transformations, independent of storage paths and catalogs."""
