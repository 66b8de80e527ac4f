"""SQL expressions for seeded pseudorandom values.

Each value is derived from a hash of the seed and the given keys. Unlike `rand()`, it is deterministic
regardless of row order, partitioning or task retries.
"""


def random_key(seed: int, *keys: str) -> str:
    """Generate a random sort key. Order by it to randomize rows, or use `min_by` to sample one uniformly."""
    return f"xxhash64({seed}L, {', '.join(keys)})"


def random_int(max_value: str, seed: int, *keys: str) -> str:
    """Sample an integer uniformly from [1, max_value]."""
    return f"(1 + pmod({random_key(seed, *keys)}, {max_value}))"


def random_uniform(seed: int, *keys: str) -> str:
    """Sample a double uniformly from [0, 1)."""
    return f"(shiftrightunsigned({random_key(seed, *keys)}, 11) / {2**53}D)"


def sample_distinct_ints(
    sample_size: int, max_value: str, seed: int, *keys: str
) -> str:
    """Sample an array of `sample_size` distinct integers from [1, max_value], or all of them if there are fewer.

    Uses Floyd's sampling algorithm, which needs one random draw per element.
    """
    candidate = random_int("bound", seed, *keys, "bound")
    return f"""aggregate(
        sequence(greatest({max_value} - {sample_size} + 1, 1L), {max_value}),
        CAST(array() AS ARRAY<BIGINT>),
        (taken, bound) -> array_append(taken, IF(array_contains(taken, {candidate}), bound, {candidate})))"""
