"""Table readers, the synthetic generator, topic folders and the snapshot table."""
