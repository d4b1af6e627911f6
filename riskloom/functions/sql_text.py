"""SQL string helpers for expressions that span many columns or are saved with a model."""


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: float | str) -> str:
    """Format a number or string as an exact SQL literal.

    Strings are hex-encoded to prevent SQL injection from data values.
    """
    if isinstance(value, str):
        return f"CAST(X'{value.encode().hex()}' AS STRING)"
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def is_finite_sql(expression: str) -> str:
    """Build a SQL predicate: true for finite numbers, false for NaN or infinity, null for null."""
    return f"abs(CAST({expression} AS DOUBLE)) < CAST('inf' AS DOUBLE)"


def without_codegen(expression: str) -> str:
    """Wrap an expression in a no-op that excludes its projection from whole-stage codegen.

    Fused projections become one Java method, and the JVM does not JIT-compile methods over 8 kB,
    so a chain of wide projections runs several times slower. Spark does not fuse a projection
    that contains a lambda, and generates many small methods for it instead.
    """
    return f"transform(array({expression}), item -> item)[0]"
