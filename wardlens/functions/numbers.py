"""Column expressions for parsing, rounding and formatting numbers."""

from decimal import Decimal
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
SCIENTIFIC_NUMBER_PATTERN = (
    r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
)

# Below this limit, floating-point error cannot push the quotient of a two-decimal amount and an
# integer across a rounding tie.
_DOUBLE_SAFE_LIMIT = 10**13


class Rounding(Enum):
    """Rounding modes, mapped to the Spark SQL functions that apply them to a double."""

    HALF_EVEN = "rint"
    HALF_AWAY = "round"
    FLOOR = "floor"


def exact_ratio(
    numerator: str,
    denominator: str,
    digits: int,
    per: int = 1,
    rounding: Rounding = Rounding.HALF_EVEN,
) -> Column:
    """Return the `ratio_sql` expression as a Column."""
    return F.expr(ratio_sql(numerator, denominator, digits, per, rounding))


def ratio_sql(
    numerator: str, denominator: str, digits: int, per: int, rounding: Rounding
) -> str:
    """Build SQL for `per * numerator / denominator` as a double, rounded from its exact value.

    Operands are SQL expressions: a numerator with at most two decimal places and an integer
    denominator. A zero denominator yields null. Means and rates often fall on a rounding tie
    (e.g. 4.025), where floating-point error can change the rounding direction and flip an alert.

    Small operands use double division, which rounds correctly in that range. Large operands use
    integer division to find the half-unit interval containing the quotient, then round a point
    within that interval.
    """
    scale_factor = 10**digits
    dividend = f"(({numerator}) * {per * scale_factor}BD)"
    divisor = f"({denominator})"
    quotient = f"""
        CASE WHEN {divisor} = 0 THEN NULL
             WHEN abs({dividend}) < {_DOUBLE_SAFE_LIMIT} THEN double({dividend}) / double({divisor})
             ELSE ((2 * {dividend}) div {divisor}) / 2
                  + signum((2 * {dividend}) % {divisor}) * signum({divisor}) / 4
        END"""
    # Adding zero normalizes -0.0 to 0.0.
    return f"{rounding.value}({quotient}) / {scale_factor} + 0D"


def positive_ratio(
    numerator: str,
    denominator: str,
    digits: int,
    per: int = 1,
    rounding: Rounding = Rounding.HALF_EVEN,
    otherwise: float | None = None,
) -> Column:
    """Return `exact_ratio` if the denominator is positive, falling back to `otherwise`."""
    ratio = exact_ratio(numerator, denominator, digits, per, rounding)
    return F.when(F.expr(f"({denominator}) > 0"), ratio).otherwise(otherwise)


def as_decimal(value: float) -> Decimal:
    """Convert a float to Decimal via its string form: 0.05, not 0.05000000000000000277."""
    return Decimal(str(value))


def clip(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp `value` to `[low, high]`. Preserves nulls, unlike `least` and `greatest`."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def truncated_count(value: Column) -> Column:
    """Truncate a double count to bigint. Returns null for NaN, infinity or overflow."""
    return F.when(F.abs(value) < 2.0**63, value.cast("bigint"))


def parse_br_number(text: Column) -> Column:
    """Parse Brazilian notation ('1.234,5' is 1234.5). Placeholders and invalid input yield null."""
    normalized = F.replace(F.replace(text, F.lit(".")), F.lit(","), F.lit("."))
    return F.when(normalized.rlike(_PLAIN_NUMBER_PATTERN), normalized.cast("double"))


def format_br_integer(value: Column) -> Column:
    """Truncate and format with dots as thousands separators: 1234567 becomes '1.234.567'."""
    return F.translate(F.format_number(value.cast("bigint"), 0), ",", ".")


def parse_double(text: Column) -> Column:
    """Parse a finite decimal or scientific number. A plain cast would also accept 'NaN' and '1d'."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(SCIENTIFIC_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number
    )


def parse_whole(text: Column) -> Column:
    """Parse an integer, including forms such as '12.0'. Returns null for any other input."""
    number = parse_double(text)
    return F.coalesce(
        text.try_cast("bigint"), F.when(number % 1 == 0, number.try_cast("bigint"))
    )


def fits_decimal(text: Column, precision: int, scale: int) -> Column:
    """Check whether `text` is a plain number that casts losslessly to `decimal(precision, scale)`."""
    integer_pattern = rf"(?=[0-9])0*+[0-9]{{0,{precision - scale}}}"
    fraction_pattern = rf"\.(?=[0-9])[0-9]{{0,{scale}}}0*+"
    return text.rlike(rf"\A[+-]?{integer_pattern}({fraction_pattern})?\z")
