"""paytally: payment-feed analytics on Spark DataFrames and Structured Streaming.

Decode JSON payment messages, set malformed ones aside, keep lifetime counts
and sums per (customerId, paymentType), publish a cumulative summary whenever
a key goes quiet, and maintain a summary store that later runs continue from.
"""

__version__ = "0.1.0"
