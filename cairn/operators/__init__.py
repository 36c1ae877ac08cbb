"""Generic DataFrame operators: staging rules, profiles, referential audits, warehouse builders,
distributed ranking and previous-row lookups, sketches, and joins planned by written size."""
