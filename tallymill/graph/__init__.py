"""Graph algorithms over the ledger, with wallets as nodes.

Each iteration is written to the shared checkpoint directory, which truncates lineage and tolerates
executor loss. Edges are shuffled once, and high-degree nodes and giant components are split across
tasks to mitigate skew.
"""
