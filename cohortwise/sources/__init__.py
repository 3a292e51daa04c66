"""Reading and writing: declared schemas, file formats, versioned outputs and databases."""
