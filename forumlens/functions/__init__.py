"""Column expressions and per-row helpers: tokenizers, JSON messages, UTC dates and the page element tree."""
