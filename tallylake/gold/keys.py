"""SQL expressions for surrogate keys.

Every key is derived from the member's natural key alone. It is therefore stable across reloads and
new members, needs no sequence or global sort, and can be computed directly from a fact row.
"""

from tallylake.codebook import NOT_INFORMED

_MAX_BIGINT = 2**63 - 1


def hash_key(*natural_key: str) -> str:
    """Hash a natural key into a surrogate key. No part of the natural key may be null.

    The result is non-negative, so it can't collide with a special member's key.
    """
    return f"pmod(xxhash64({', '.join(natural_key)}), {_MAX_BIGINT})"


def period_key(year: str, quarter: str = "NULL") -> str:
    """Compute the period key as `year * 10`, plus the quarter if there is one."""
    return f"({year} * 10 + coalesce({quarter}, 0))"


def fill_not_informed(answer: str) -> str:
    """Replace a null answer with the `NOT_INFORMED` label used in the dimensions."""
    return f"coalesce({answer}, '{NOT_INFORMED}')"
