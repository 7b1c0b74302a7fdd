"""windvane: Spark jobs for keyed JSON weather observations.

Looks up current conditions per location, publishes them as keyed JSON
messages, relays them between topics and parses them into typed columns,
then runs reports over the stored topics. Every job is a DataFrame plan
that runs the same way in batch and, where it streams, under Structured
Streaming with a checkpoint.
"""

__all__ = ["session", "schemas"]
