"""Feed schemas, table definitions, and the transformation rules between them."""
