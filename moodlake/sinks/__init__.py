"""Writers: tables, idempotent batch appends and one-object-per-key stores."""
