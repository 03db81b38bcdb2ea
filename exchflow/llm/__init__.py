"""Operations on training text for language models: archives, tokens, deduplication, filters, mixing."""
