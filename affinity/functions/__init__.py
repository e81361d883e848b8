"""Column expressions shared by the operators (all built-in Spark functions)."""

from affinity.functions.hashing import SPLIT_SEED, split_digit, three_way_split

__all__ = ["SPLIT_SEED", "split_digit", "three_way_split"]
