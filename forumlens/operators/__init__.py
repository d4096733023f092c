"""DataFrame-to-DataFrame building blocks: cleaning, ranking, ids, graph, keywords, extraction, crawl and serving operators."""
