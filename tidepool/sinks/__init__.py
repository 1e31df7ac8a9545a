"""Writers: rolling text files, relational append, key-value, document and wide-column upserts,
and a per-task client writer for any external store."""
