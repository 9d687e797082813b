"""Table schemas, the catalogue loader and the table sinks."""
