"""Training-data operators: quality, language, toxicity, near copies, mixing, tokens, chat windows, search and scoring."""
