"""Helpers for the DuckDB cross-check SQL: exact rounding and top-N ranking."""


def to_cents(amount: str) -> str:
    """Build SQL that converts an amount with at most two decimal places to integer cents."""
    return f"(({amount})::DECIMAL(30,2) * 100)::HUGEINT"


def ratio_half_away(numerator: str, denominator: str, digits: int) -> str:
    """Build SQL for a ratio of integers, rounded half away from zero; null on division by zero."""
    return _rounded_ratio(numerator, denominator, digits, to_even=False)


def ratio_half_even(numerator: str, denominator: str, digits: int) -> str:
    """Build SQL for a ratio of integers, rounded half to even; null on division by zero."""
    return _rounded_ratio(numerator, denominator, digits, to_even=True)


def ranked(
    source_sql: str, columns: str, order: str, count: int, where: str = "true"
) -> str:
    """Build SQL that selects the top `count` rows of a query, ranked from 1."""
    return f"""
        SELECT row_number() OVER (ORDER BY {order})::INT AS posicao, {columns}
        FROM ({source_sql}) WHERE {where} ORDER BY 1 LIMIT {count}"""


def _rounded_ratio(numerator: str, denominator: str, digits: int, to_even: bool) -> str:
    dividend = f"abs(({numerator})::HUGEINT) * {2 * 10**digits}"
    divisor = f"nullif(abs(({denominator})::HUGEINT), 0)"
    quotient = f"({dividend} + {divisor}) // (2 * {divisor})"
    if to_even:
        quotient += f" - (({dividend}) % (4 * {divisor}) = {divisor})::INT"
    return f"((sign({numerator}) * sign({denominator}) * ({quotient}))::BIGINT / {10**digits})"
