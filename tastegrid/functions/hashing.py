"""Deterministic hashing for bucketing and sampling. Results depend only on input values, so task retries are safe."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIFORM_HASH_RANGE = 2**53


def bucket_of(n_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash the keys to a bucket id from 0 to ``n_buckets - 1``."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")


def explode_bucket_ids(n_buckets: Column | int) -> Column:
    """Generate one row per bucket id."""
    return F.explode(F.sequence(F.lit(0), (F.lit(n_buckets) - 1).cast("int")))


def uniform_hash(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniformly distributed value in [0, 1)."""
    return (
        F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(_UNIFORM_HASH_RANGE))
        / _UNIFORM_HASH_RANGE
    )
