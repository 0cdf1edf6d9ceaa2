"""DataFrame-to-DataFrame operators: dedup, decode, totals, bursts and the snapshot."""
