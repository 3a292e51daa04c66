"""DataFrame-to-DataFrame operators, independent of paths and file formats."""
