"""Column expressions for strings, timestamps and the nested arrays in film documents."""
