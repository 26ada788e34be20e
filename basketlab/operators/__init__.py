"""DataFrame operators: baskets, chunks, ordering, mining, support and report."""
