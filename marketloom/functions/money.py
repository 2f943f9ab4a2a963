"""SQL expressions for exact monetary totals and shares of a total."""

TOTAL_DECIMAL_TYPE = "decimal(20,2)"


def coalesce_to_zero(amount: str) -> str:
    """Cast the amount to ``TOTAL_DECIMAL_TYPE``, replacing null with 0."""
    return f"CAST(coalesce({amount}, 0) AS {TOTAL_DECIMAL_TYPE})"


def total(amount: str) -> str:
    """Sum a group's non-null amounts, returning 0 if there are none."""
    return coalesce_to_zero(f"sum({amount})")


def share_of_total(amount: str, partition_by: str) -> str:
    """Divide the amount by the total of its ``partition_by`` group, returning null if the total is 0."""
    partition_total = f"sum({amount}) OVER (PARTITION BY {partition_by})"
    return f"try_divide(CAST({amount} AS double), CAST({partition_total} AS double))"
