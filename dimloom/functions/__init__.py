"""Column-level rules: name standardization, space trimming and guarded casts."""
