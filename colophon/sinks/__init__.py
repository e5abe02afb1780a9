"""Writers: headed CSV (plain and gzip), re-compression and per-row text files."""
