"""Table-agnostic DataFrame operators that stay parallel on hot keys."""
