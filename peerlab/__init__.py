"""peerlab: Spark jobs for a peer-review programming school.

Learners (peers) attempt tasks; another peer reviews each attempt, an autotester
checks some blocks, successful attempts earn XP, every review moves one peer point
from the reviewed peer to the reviewer, and a door log records campus entries and
exits. The package loads and validates these tables, applies review events in
batches or as streams, and answers reporting questions about them.

Every operator is a function from DataFrames to a DataFrame built from Spark's own
relational operators, so Catalyst plans it and executors run it in parallel.
"""

__all__ = ["schemas"]
