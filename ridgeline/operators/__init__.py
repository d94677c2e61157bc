"""Reusable DataFrame operators: size-checked broadcasts, type-2 merges,
dense surrogate keys, ordered gaps and graph iterations."""
