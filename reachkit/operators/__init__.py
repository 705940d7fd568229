"""DataFrame-to-DataFrame building blocks: counts, sketches, exact sets, Bloom filters, profiles."""
