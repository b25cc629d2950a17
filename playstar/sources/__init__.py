"""Sources: raw landing inputs, strict JSON parsing and source inventories."""
