"""Column expressions for factor vectors."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_FUSED_TERMS = 16
MAX_UNROLLED_TERMS = 128
SIMILARITY_DECIMALS = 9


def dot_product(left: str, right: str, length: int) -> Column:
    """Compute the dot product of two array columns of the given length, or null if either is null."""
    return _unrolled_sum(lambda i: f"{left}[{i}] * {right}[{i}]", length)


def squared_distance(left: str, right: str, length: int) -> Column:
    """Compute the squared Euclidean distance between two array columns of the given length."""
    return _unrolled_sum(lambda i: f"pow({left}[{i}] - {right}[{i}], 2)", length)


def is_nonzero(vector: Column | str) -> Column:
    """Check that the vector has a nonzero element, as required for cosine similarity."""
    return F.exists(vector, lambda x: x != 0)


def similarity_sort_key(similarity: Column) -> Column:
    """Return a rounded sort key so that similarities differing only by floating-point noise tie."""
    return F.rint(similarity * 10.0**SIMILARITY_DECIMALS)


def _unrolled_sum(build_term: Callable[[int | str], str], length: int) -> Column:
    """Build a sum of unrolled terms, which are compiled and run about four times as fast as array lambdas.

    Long sums still end with a lambda to opt out of whole-stage code generation, which
    would put all terms in one method too large for the JVM to optimise.
    """
    n_unrolled = (
        length if length <= MAX_FUSED_TERMS else min(length - 1, MAX_UNROLLED_TERMS)
    )
    terms = [build_term(i) for i in range(n_unrolled)]
    if n_unrolled < length:
        terms.append(
            f"aggregate(sequence({n_unrolled}, {length - 1}), 0D, (total, i) -> total + {build_term('i')})"
        )
    return F.expr(_balanced_sum(terms or ["0D"]))


def _balanced_sum(terms: list[str]) -> str:
    mid = len(terms) // 2
    return (
        f"({_balanced_sum(terms[:mid])} + {_balanced_sum(terms[mid:])})"
        if mid
        else terms[0]
    )
