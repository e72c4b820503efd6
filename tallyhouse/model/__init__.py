"""Table definitions: columns, types, length limits, keys and storage layout."""
