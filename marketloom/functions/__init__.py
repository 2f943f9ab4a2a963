"""Scalar and aggregate expressions, built as Spark SQL strings so that they all run inside the JVM."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import expr


def alias_expressions(**expressions: str) -> list[Column]:
    """Convert ``name="SQL expression"`` pairs to aliased columns for ``select``, ``groupBy`` or ``agg``."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def literal(text: str) -> str:
    """Quote ``text`` as a Spark SQL string literal, escaped to prevent ``${variable}`` substitution."""
    return "'" + re.sub(r"[\\']|(?<=\$)\{", r"\\\g<0>", text) + "'"


def identifier(*parts: str) -> str:
    """Build a Spark SQL identifier, quoting each part so that it may contain any character."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
