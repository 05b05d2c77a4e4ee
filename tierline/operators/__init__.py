"""DataFrame operators: conform, summaries, history, geography and more."""
