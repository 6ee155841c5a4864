"""DataFrame-to-DataFrame operators: posts, topics, corpus, sentiment, statistics and models."""
