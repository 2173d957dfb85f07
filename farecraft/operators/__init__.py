"""DataFrame-in, DataFrame-out transformations, independent of the storage layer."""
