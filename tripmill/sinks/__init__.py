"""Writers for catalog tables, incrementally maintained tables, Parquet directories and relational databases."""
