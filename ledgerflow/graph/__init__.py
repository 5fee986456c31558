"""Graph algorithms over accounts and currencies.

Iterative jobs materialize their state after every iteration, which keeps query plans short and limits
recomputation after an executor failure to one iteration. Every join has a materialized side, which
Spark broadcasts only when it is small. Edges of high-degree nodes are salted across tasks to reduce skew.
"""
